"""Credentials in texts, told apart by how many owners publish the same value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.llm.tables import read, salted_join
from vaultspark.session import checkpointed

KINDS = ("assign", "access", "hex", "key")
# Kinds are listed in the order that breaks ties between spans with one start.
# Pattern, group that holds the secret value, fewest characters of that group.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    # Long mixed tokens of any vendor; counted only when they look random, no other kind covers them and few owners hold them.
    "key": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}", 0, 20),
}

# Tokens of kind "key" with such a start are keys. Others must look random: what is left without UUIDs and without parts
# that are only letters or only digits has LEAST_MIXED characters, and in MIXED of them a change between letters and
# digits, an odd capital or a row of consonants begins. Words, file names and dates joined by hyphens don't.
KNOWN_START = r"^(?:gh[oprsu]_|github_pat_|glpat-|xox[abeprs]-|[rs]k_(?:live|test)_|AIza)"
PLAIN_PART = (r"[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}"
              r"|(?<![A-Za-z0-9])(?:[A-Za-z]++|[0-9]++)(?![A-Za-z0-9])")
CHANGE = r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z][A-Z0-9])|(?i:[b-df-hj-np-tv-xz]{4})"
LEAST_MIXED, MIXED = 14, 0.18

# A value that this many owners publish is an example that people copy, not a live credential.
EXAMPLE_OWNERS = 5

MASK = "[secret]"


def looks_random(value: Column) -> Column:
    mixed = F.regexp_replace(value, PLAIN_PART, "")
    size = F.length(F.translate(mixed, "_-", ""))
    return value.rlike(KNOWN_START) | ((size >= LEAST_MIXED) & (F.size(F.regexp_extract_all(mixed, F.lit(CHANGE), F.lit(0))) >= size * MIXED))


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind: positions come from the lengths of matches and of the gaps between them."""
    pattern, group, least = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    steps = F.arrays_zip(matches.alias("match"), values.alias("value"), F.split(text, pattern, -1).alias("gap"))
    shape = "array<struct<kind: string, order: int, start: long, end: long, from: long, value: string>>"
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(shape).alias("found"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(F.lit(kind).alias("kind"), F.lit(KINDS.index(kind)).alias("order"), start.alias("start"),
                        end.alias("end"), (end - F.length(x["value"])).alias("from"), F.sha2(x["value"], 256).alias("value"))
        good = x["match"].isNotNull() & (F.length(x["value"]) >= least)
        if kind == "key":
            good &= looks_random(x["value"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"),
                        F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(steps, begin, step, lambda s: s["found"])).otherwise(F.array().cast(shape))


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: the candidate spans of ``text`` in code points, values as SHA-256.

    A null text has none; an input column named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("secrets", F.concat(*(_spans(text, kind) for kind in KINDS)))
    covered = lambda s: F.exists("secrets", lambda b: (b["kind"] != "key") & (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return found.withColumn("secrets", F.filter("secrets", lambda s: (s["kind"] != "key") | ~covered(s)))


def judged(found: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Add to each span of ``secrets`` its value's ``owners`` and ``repositories`` in the whole corpus, and ``live``.

    A span is live when fewer than ``EXAMPLE_OWNERS`` owners publish its value.
    Spans of kind ``key`` that aren't live are dropped.  A null owner or
    repository isn't counted.  Every input row comes back once, repeated rows
    too.  Frequencies are summed per value, owner and repository before they
    are moved, and a value in very many documents is dealt over tasks.
    """
    shape = ("array<struct<start: long, order: int, kind: string, end: long, from: long, "
             "owners: long, repositories: long, live: boolean>>")
    rows = checkpointed(found.where(F.size("secrets") > 0).select(
        F.struct(*found.columns).alias("row"), "secrets", owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"), F.monotonically_increasing_id().alias("row_id")))
    each = rows.select("row_id", "owner", "repository", F.explode("secrets").alias("s")).select("*", F.col("s.value").alias("value"))
    spread = each.groupBy("value", "owner", "repository").agg(F.lit(1)).groupBy("value").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    verdicts = salted_join(each.select("row_id", "value", "s"), spread, "value", F.col("row_id")).withColumn(
        "live", F.col("owners") < EXAMPLE_OWNERS).where("live or s.kind != 'key'")
    spans = verdicts.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct(
        "s.start", "s.order", "s.kind", "s.end", "s.from", "owners", "repositories", "live"))).alias("judged"))
    others = [c for c in found.columns if c.lower() != "secrets"]
    with_some = rows.join(spans, "row_id", "left").select(
        *(F.col("row").getField(c).alias(c) for c in others),
        F.coalesce("judged", F.array().cast(shape)).cast(shape).alias("secrets"))
    without = found.where(F.size("secrets") == 0).select(*others, F.array().cast(shape).alias("secrets"))
    return with_some.union(without)


def without_live_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """``docs`` in their own columns, with the value of every live credential masked in ``text``.

    A null or empty text holds none, and repeated rows stay.  Only text and
    n_chars change; an own column named secrets is kept aside meanwhile.
    """
    live = F.filter("secrets", lambda s: s["live"])

    def step(state: Column, s: Column) -> Column:
        fresh = F.struct(s["end"].alias("at"), F.concat(
            state["out"], F.expr("text").substr((state["at"] + 1).cast("int"), F.greatest(s["from"] - state["at"], F.lit(0)).cast("int")),
            F.lit(MASK)).alias("out"))
        return F.when(s["end"] <= state["at"], state).otherwise(fresh)

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.col("text").substr((s["at"] + 1).cast("int"), F.length("text")))
    masked = F.when(F.size(live) > 0, F.aggregate(live, begin, step, rest)).otherwise(F.col("text"))
    fresh = {"text": masked, "n_chars": F.length(masked).cast("long")}
    own = {c: "own secrets" if c.lower() == "secrets" else c for c in docs.columns}
    return judged(with_candidates(docs.withColumnsRenamed(own)), owner, repository).select(
        *(fresh.get(c, F.col(f"`{hidden}`")).alias(c) for c, hidden in own.items()))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in ``documents``; a source is the owner, its texts in one language a repository."""
    docs = read(spark, folder, "documents")
    narrow = checkpointed(with_candidates(docs).select("doc_id", "source", "lang", "secrets"))
    found = judged(narrow, F.col("source"), F.concat_ws("/", "source", "lang"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "key")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
