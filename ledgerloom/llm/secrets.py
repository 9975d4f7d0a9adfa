"""Secret scans that link the parts of multipart credentials.

Some patterns are secrets on their own (``STRONG``).  Others are only weak
candidates: a 40-character key may be any checksum, an address is usually
harmless.  They are reported only where complementary parts occur within
``SCOPE`` characters of each other: an identifier with a secret, or an
endpoint with both.

Everything is done with built-in functions.  A pattern's matches come with the
text before each, so running sums of lengths give their positions.  Parts are
then ordered by position within their text, and each looks at the nearest
part of every other role before and after it, which is an interval join that
makes no pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters between parts of one credential.
SCOPE = 250


@dataclass(frozen=True)
class Part:
    """``role`` is id, secret or endpoint; matches count if ``group`` has at
    least ``least`` characters; ``cue`` is found in every text with a match."""

    kind: str
    role: str
    strong: bool
    pattern: str
    cue: str
    group: int = 0
    least: int = 1


#: In the order in which parts that start together are listed.
PARTS = (
    Part("assign", "secret", True,
         r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
         r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]""", 2, 8),
    Part("access", "id", True, r"AKIA[A-Z0-9]+", "AKIA", 0, 16),
    Part("hex", "secret", True, r"[0-9a-f]+", r"[0-9a-f]{32}", 0, 32),
    Part("account", "id", False, r"""(?i:(?:client|account|user|key)_?(?:id|name)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{4,}))""",
         r"(?i)(?:client|account|user|key)_?(?:id|name)[^:=]{0,2}\x20*[:=]"),
    Part("key", "secret", False,
         r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
         r"[A-Za-z0-9+/]{40}"),
    Part("endpoint", "endpoint", False, r"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s3)://[^\s\x22\x27<>]+", "://"),
)
_ORDER = {p.kind: i for i, p in enumerate(PARTS)}
BASE_KINDS = tuple(p.kind for p in PARTS if p.strong)


def _matches(text: Column, number: int, part: Part) -> Column:
    """Every match as (kind, place, gap, length, fits): characters since the
    last match, its own, and whether it is long enough."""
    # The last piece, up to the end of the text, keeps the search linear.
    pieces = F.lit(rf"([\s\S]*?)(?:({part.pattern})|\z)")
    gaps, found = F.regexp_extract_all(text, pieces, F.lit(1)), F.regexp_extract_all(text, pieces, F.lit(2))

    def one(pair: Column, place: Column) -> Column:
        long_enough = F.length(F.regexp_extract(pair["found"], part.pattern, part.group)) >= part.least \
            if part.group else F.length(pair["found"]) >= part.least
        return F.struct(F.lit(number).alias("kind"), place.alias("place"), F.length(pair["gap"]).alias("gap"),
                        F.length(pair["found"]).alias("length"), long_enough.alias("fits"))

    listed = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("found")), one)
    empty = F.array().cast("array<struct<kind:int,place:int,gap:int,length:int,fits:boolean>>")
    return F.when(text.rlike(part.cue), F.filter(listed, lambda m: m["length"] > 0)).otherwise(empty)


def find_secrets(texts: DataFrame, text_column: str = "text", scope: int = SCOPE) -> DataFrame:
    """(text_key, spans) for every different text with secrets: ``text_key``
    is ``key_of`` the text, ``spans`` the sorted array of (start, rank, stop,
    kind), in code points, the stop exclusive.  Texts are scanned whole; NULL
    is an empty text."""
    text = F.col("text")
    scanned = texts.select(F.coalesce(F.col(text_column), F.lit("")).alias("text")).select(
        key_of(text).alias("text_key"), F.concat(*[_matches(text, i, p) for i, p in enumerate(PARTS)]).alias("parts"))
    parts = scanned.where(F.size("parts") > 0).groupBy("text_key").agg(F.first("parts").alias("parts")).select(
        "text_key", F.inline("parts"))
    so_far = Window.partitionBy("text_key", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("stop", F.sum(F.col("gap") + F.col("length")).over(so_far)).where("fits").select(
        "text_key", "kind", (F.col("stop") - F.col("length")).alias("start"), "stop")

    of = lambda role: F.col("kind").isin([i for i, p in enumerate(PARTS) if p.role == role])
    order = Window.partitionBy("text_key").orderBy("start", "kind")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)

    def near(role: str) -> Column:
        ends = F.max(F.when(of(role), F.col("stop"))).over(before)
        starts = F.min(F.when(of(role), F.col("start"))).over(after)
        return F.coalesce(F.col("start") - ends <= scope, F.lit(False)) | F.coalesce(starts - F.col("stop") <= scope, F.lit(False))

    linked = parts.withColumns({f"near_{r}": near(r) for r in ("id", "secret")})
    reported = linked.where(
        F.col("kind").isin([_ORDER[k] for k in BASE_KINDS]) | (of("id") & F.col("near_secret")) | (of("secret") & F.col("near_id"))
        | (of("endpoint") & F.col("near_id") & F.col("near_secret")))
    names = F.array(*[F.lit(p.kind) for p in PARTS])
    span = F.struct("start", F.col("kind").alias("rank"), "stop", F.element_at(names, F.col("kind") + 1).alias("kind"))
    return reported.groupBy("text_key").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def key_of(text: Column) -> Column:
    return F.sha2(text, 256)


def scan_secrets(docs: DataFrame, text_column: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with a last column ``spans`` (see ``find_secrets``), empty
    where there is no secret.  Every row stays: repeated rows get equal spans,
    NULL texts none.  A column named ``spans`` is replaced."""
    names = [c for c in docs.columns if c != "spans"]
    plain = docs.select(*names).toDF(*[f"c{i}" for i in range(len(names))])
    text = F.coalesce(F.col(f"c{names.index(text_column)}"), F.lit(""))
    found = find_secrets(docs, text_column, scope).withColumnRenamed("text_key", "k")
    joined = plain.withColumn("key", key_of(text)).join(found, F.col("key") == F.col("k"), "left").drop("key", "k")
    none = F.array().cast(found.schema["spans"].dataType)
    return joined.withColumn("spans", F.coalesce("spans", none)).toDF(*names, "spans")


def mask_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[removed]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; texts
    without secrets and all other columns are unchanged, except ``n_chars``,
    which follows the text."""
    text = F.col(text_column)

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        between = F.substring(text, done["at"].cast("int") + 1, F.greatest(F.lit(0), span["start"] - done["at"]).cast("int"))
        return F.struct(F.concat(done["out"], between, F.when(fresh, F.lit(mark)).otherwise("")).alias("out"),
                        F.greatest(done["at"], span["stop"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))
    masked = F.aggregate("spans", start, step, lambda d: F.concat(d["out"], F.substring(text, d["at"].cast("int") + 1, F.length(text))))
    out = scan_secrets(docs, text_column).withColumn(text_column, F.when(F.size("spans") > 0, masked).otherwise(text))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("spans") > 0, F.length(text)).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, as counts and spans."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
