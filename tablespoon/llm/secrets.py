"""Secrets in texts, told apart from copied examples by how widely they are owned.

Patterns find the candidates. A candidate's hash is then counted over the whole corpus, by
distinct repositories and distinct owners: sample keys from documentation turn up with many
owners, a real credential with one. Only hashes are compared, so no secret is stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablespoon.llm.stored import stored

# Kind, pattern, group that holds the secret, its least length. Java's (?i) folds ASCII only.
_ASSIGN = (
    r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_PATTERNS = [
    ("assign", _ASSIGN, 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
# Published formats of keys that need no assignment beside them.
FORMAT_PATTERNS = [
    ("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    ("payment", r"[sr]k_live_[A-Za-z0-9]{16,}", 0, 24),
    ("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60),
]


def running_sums(numbers: Column) -> Column:
    """The sums of the first 1, 2, ... elements of an array of integers.

    Every step adds to each element the one that stands 1, 2, 4, ... places before it, so an
    array of n elements takes log n steps. Appending one sum after the other would copy the array n times.
    """
    length = F.size(numbers)
    steps = F.sequence(F.lit(0), F.length(F.bin(length)) - 1)

    def add_shifted(sums: Column, step: Column) -> Column:
        shift = F.least(F.call_function("shiftleft", F.lit(1), step), F.size(sums))
        earlier = F.concat(F.array_repeat(F.lit(0), shift), F.slice(sums, F.lit(1), F.size(sums) - shift))
        return F.zip_with(sums, earlier, lambda a, b: a + b)

    return F.aggregate(steps, numbers, add_shifted)


def find_spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All leftmost non-overlapping matches with a secret of at least ``least`` characters.

    An array of (start, order, kind, end, secret), positions in code points. Splitting a
    text at a pattern gives what lies between the matches, so the lengths of both, added
    up in turn, give the positions.
    """

    def place(matches: Column) -> Column:
        secrets = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        lengths = F.transform(matches, lambda m: F.char_length(m))
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        ends = running_sums(F.zip_with(gaps, lengths, lambda gap, length: F.char_length(gap) + length))
        placed = F.zip_with(
            F.zip_with(ends, lengths, lambda end, length: F.struct((end - length).alias("start"), end.alias("end"))),
            secrets,
            lambda at, secret: F.struct(
                at["start"].alias("start"),
                F.lit(order).alias("order"),
                F.lit(kind).alias("kind"),
                at["end"].alias("end"),
                F.xxhash64(secret).alias("secret"),
                (F.char_length(secret) >= least).alias("long"),
            ),
        )
        return F.filter(placed, lambda s: s["long"])

    # As the element of an array, the matches are found once and used several times, and a text
    # without any is read only once.
    found = F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return F.flatten(F.transform(F.filter(found, lambda matches: F.size(matches) > 0), place))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def scan_secrets(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", most_owners: int = 1
) -> DataFrame:
    """Find secrets in every row of ``docs`` (``doc_id``, ``text``, repository and owner).

    Returns ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``; ``base_sha256``, the hash of
    those three kinds' spans written kind:start:end; ``spans``, all spans written likewise;
    ``n_live``, the secrets found with at most ``most_owners`` owners; ``n_example``, those
    with more; and ``most_repositories`` that any secret of the row was found in.

    Null text counts as empty. A null repository or owner counts as one of its own. Equal
    rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = [*BASE_PATTERNS, *FORMAT_PATTERNS]
    found = F.concat(*(find_spans(text, i, *p) for i, p in enumerate(patterns)))
    scanned = stored(
        docs.select(
            "doc_id",
            F.xxhash64(text).alias("text_key"),
            F.col(repository).cast("string").alias("repository"),
            F.col(owner).cast("string").alias("owner"),
            F.array_sort(found).alias("found"),
        ),
        "secrets",
    )
    seen = scanned.where(F.size("found") > 0).select(
        "doc_id", "text_key", "repository", "owner", F.explode(F.array_distinct("found.secret")).alias("secret")
    )
    # One row per secret and holder first, so that a secret copied everywhere costs its
    # group one row per holder and task, not one per copy.
    spread = (
        seen.select("secret", F.explode(F.array(
            F.struct(F.lit(True).alias("owns"), F.col("owner").alias("holder")),
            F.struct(F.lit(False).alias("owns"), F.col("repository").alias("holder")),
        )).alias("by"))
        .distinct()
        .groupBy("secret")
        .agg(F.count_if("by.owns").alias("owners"), F.count_if(~F.col("by.owns")).alias("repositories"))
    )
    judged = (
        seen.select("doc_id", "text_key", "secret").distinct()
        .join(spread, "secret")
        .groupBy("doc_id", "text_key")
        .agg(
            F.count_if(F.col("owners") <= most_owners).alias("n_live"),
            F.count_if(F.col("owners") > most_owners).alias("n_example"),
            F.max("repositories").alias("most_repositories"),
        )
    )
    base = F.filter("found", lambda s: s["order"] < len(BASE_PATTERNS))
    same = F.col("s.doc_id").eqNullSafe(F.col("j.doc_id")) & (F.col("s.text_key") == F.col("j.text_key"))
    return scanned.alias("s").join(judged.alias("j"), same, "left").select(
        "s.doc_id",
        *(
            F.size(F.filter("found", _of_kind(kind))).cast("long").alias(f"n_{kind}")
            for kind, *_ in BASE_PATTERNS
        ),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example", "most_repositories")),
    )
