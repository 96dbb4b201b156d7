"""Finding secrets, and telling live ones from published examples.

Patterns find candidates.  How many owners and repositories hold the same value, counted
over the whole corpus, then separates the two kinds: an example key is copied widely,
while a live one stays with its owner.  Long mixed tokens that no pattern names are
reported only when they look live by that measure.

All steps are built-in column functions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.llm.tables import stored

# Kind, pattern, group that holds the secret, least length of that group.
BASE_PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# A long token is a candidate when it mixes digits with both cases.
MIXED = ("mixed", r"[A-Za-z0-9_-]{24,}", 0, 24)
MATCH = "struct<rank:int,nth:int,gap:int,size:int,secret:binary>"


def matches_of(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of one pattern: the length of the stretch before each, its own length, and a
    digest of its secret part, null where that is too short.

    Splitting at the pattern gives the stretches between matches.  Running sums of both
    lengths are the places; a window takes them, which stays linear in long texts.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    both = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"))

    def described(x: Column, nth: Column) -> Column:
        secret = F.regexp_extract(x["match"], pattern, group)
        fits = F.length(secret) >= least
        if kind == MIXED[0]:
            fits = fits & secret.rlike("[0-9]") & secret.rlike("[a-z]") & secret.rlike("[A-Z]")
        return F.struct(
            F.lit(rank).alias("rank"), nth.alias("nth"), x["gap"].alias("gap"), F.length(x["match"]).alias("size"),
            F.when(fits, F.unhex(F.sha2(secret, 256))).alias("secret"),
        )

    found = F.transform(F.filter(both, lambda x: x["match"].isNotNull()), described)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{MATCH}>"))


def find_secrets(
    docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id", example_owners: int = 5, example_repositories: int = 100
) -> DataFrame:
    """Replace the text of each row by ``secrets``, the spans found in it.

    Each span has start and end (in characters, end exclusive), kind, owners and
    repositories (how many hold the same secret) and live, true for fewer than
    ``example_owners`` owners and fewer than ``example_repositories`` repositories.  Spans are
    ordered by start, then in the order of the patterns.  All other columns are kept, but for
    one named ``secrets``.  Null and empty texts hold no secrets; a null owner or repository
    counts as none.  Secrets are counted and stored as digests, never as text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kinds = [*BASE_PATTERNS, MIXED]
    others = [c for c in docs.columns if c not in (text, "secrets")]
    found = stored(
        docs.select(
            F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(owner).cast("string").alias("owner"),
            F.col(repository).cast("string").alias("repository"),
            F.concat(*(matches_of(body, i, *kind) for i, kind in enumerate(kinds))).alias("matches"),
            F.monotonically_increasing_id().alias("n"),
        ),
        "secret-candidates",
    )
    each = found.select("n", "owner", "repository", F.inline("matches"))
    so_far = Window.partitionBy("n", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")).where("secret is not null")
    held = placed.select("secret", "owner", "repository").distinct()
    by_owner = held.groupBy("secret", "owner").agg(F.count("repository").alias("repositories"))
    spread = by_owner.groupBy("secret").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    kind = F.element_at(F.array(*(F.lit(k[0]) for k in kinds)), F.col("rank") + 1)
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "rank", kind.alias("kind"), "end", "owners", "repositories", live.alias("live"))
    listed = (
        placed.join(spread, "secret").select("n", span.alias("span"))
        .where((F.col("span.kind") != MIXED[0]) | F.col("span.live"))
        .groupBy("n").agg(F.array_sort(F.collect_list("span")).alias("secrets"))
    )
    none = F.array().cast(listed.schema["secrets"].dataType)
    return found.select("n", "row").join(listed, "n", "left").select("row.*", F.coalesce("secrets", none).alias("secrets"))


def masked(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with the given spans replaced; overlapping spans become one mask."""

    def merge(acc: Column, s: Column) -> Column:
        last = F.element_at(acc, -1)
        span = F.struct(s["start"].alias("start"), s["end"].alias("end"))
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return (
            F.when(F.size(acc) == 0, F.array(span))
            .when(s["start"] < last["end"], F.array_append(F.slice(acc, F.lit(1), F.size(acc) - 1), wider))
            .otherwise(F.array_append(acc, span))
        )

    joined = F.aggregate(secrets, F.array().cast("array<struct<start:int,end:int>>"), merge)
    return F.aggregate(
        F.reverse(joined), text,
        lambda t, s: F.concat(F.substring(t, F.lit(1), s["start"]), F.lit(mask), F.substring(t, s["end"] + 1, F.length(t))),
    )
