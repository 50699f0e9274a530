"""Find credentials in documents, also those that only their company gives away.

Some strings are secrets on sight: a value assigned to ``password``, an access
key id, a long hexadecimal run.  Others are weak candidates: a user name, a
value called ``key``, a connection address.  One of these says little alone,
but an identifier or address close to a secret is a usable login.  Weak
candidates are therefore joined, as intervals on the text, with the
complementary parts of the same scope, and reported only where both meet.

Everything is built-in DataFrame functions.  Positions are in code points,
ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.llm.corpus import broadcast_if_small, durable, read_corpus, text_of

SECRET, LOGIN = "secret", "login"


@dataclass(frozen=True)
class Part:
    """One kind of credential part: its pattern and what it contributes."""

    kind: str
    pattern: str
    side: str  # SECRET, or LOGIN for identifiers and endpoints
    weak: bool
    value_group: int = 0
    least: int = 1  # characters that the value group must have


def _assigned(names: str, value: str) -> str:
    return rf"""(?i)({names})["']?\x20*[:=]\x20*["']?({value})"""


PARTS = (
    Part("assign", _assigned("password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"),
         SECRET, False, 2, 6),
    Part("access", "AKIA[A-Z0-9]{16,}", LOGIN, False),
    Part("hex", "[0-9a-f]{24,}", SECRET, False),
    Part("identifier",
         _assigned(r"\buser(?:name)?|\blogin|\baccount|\bclient_?id|\baccess_?key_?id",
                   r"[A-Za-z0-9@+/_.-]+"),
         LOGIN, True, 2, 3),
    Part("value",
         _assigned(r"\bpwd|\bpass|\bpassphrase|\bauth|\bcredentials?|\b(?:private_?)?key",
                   r"[A-Za-z0-9+/_.=!@#$%^&*-]+"),
         SECRET, True, 2, 6),
    Part("endpoint", r"""(?i)\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", LOGIN, True),
)

#: Parts that start within so many code points of each other share a scope.
SCOPE = 200

MASK = "[SECRET]"


def _matches(text: Column, rank: int, part: Part) -> Column:
    """Per match of ``part``: the gap before it and the lengths of match and value.

    The text between matches comes from splitting at the same pattern, so the
    running sum of gaps and matches gives every match its position.
    """
    pattern = F.lit(part.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(part.value_group))
    zipped = F.arrays_zip(
        F.split(text, part.pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value")
    )
    sized = F.transform(
        F.filter(zipped, lambda m: m["whole"].isNotNull()),
        lambda m: F.struct(
            F.lit(rank).alias("rank"), F.length(m["gap"]).alias("gap"),
            F.length(m["whole"]).alias("size"), F.length(m["value"]).alias("value"),
        ),
    )
    return F.when(text.rlike(part.pattern), sized).otherwise(
        F.array().cast("array<struct<rank:int,gap:int,size:int,value:int>>"))


def _positions(scanned: DataFrame) -> DataFrame:
    """One row per match that is long enough: ``row, rank, start, end, side, weak``."""
    running = Window.partitionBy("row", "rank").orderBy("pos")
    hits = scanned.select("row", F.posexplode("hits").alias("pos", "hit")).select(
        "row", "pos", "hit.*")
    end = F.sum(F.col("gap") + F.col("size")).over(running)
    least = F.array(*(F.lit(p.least) for p in PARTS))
    of = {name: F.element_at(F.array(*(F.lit(getattr(p, name)) for p in PARTS)), F.col("rank") + 1)
          for name in ("kind", "side", "weak")}
    return (
        hits.withColumn("end", end)
        .filter(F.col("value") >= F.element_at(least, F.col("rank") + 1))
        .select("row", "rank", (F.col("end") - F.col("size")).alias("start"), "end",
                *(column.alias(name) for name, column in of.items()))
    )


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have a complementary part within ``scope``.

    The text is divided into bins as wide as a scope, so a partner lies in the
    part's own bin or in one beside it.  Each bin is first reduced to its first
    and last start per side: that decides every case and keeps the join linear,
    however many parts stand together.
    """
    binned = parts.withColumn("bin", F.floor(F.col("start") / scope))
    extent = binned.groupBy("row", "bin", "side").agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    partner = extent.select(
        F.col("row").alias("partner_row"), F.col("side").alias("partner_side"), "first", "last",
        F.explode(F.array(F.col("bin") - 1, F.col("bin"), F.col("bin") + 1)).alias("partner_bin"),
    )
    near = (
        (F.col("row") == F.col("partner_row")) & (F.col("bin") == F.col("partner_bin"))
        & (F.col("side") != F.col("partner_side"))
        & (F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope)
    )
    return binned.filter("weak").join(partner, near, "left_semi").drop("bin")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope: int = SCOPE) -> DataFrame:
    """All credential spans of every document.

    Returns one row per input row: ``doc_id``, ``text_sha256`` and ``spans``,
    an array of ``(start, rank, kind, end, weak)`` by start, then kind in the
    order of :data:`PARTS`.

    A null text is read as empty and has no spans; null or repeated ids are
    kept apart, since rows are told apart by position, not by id; an empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    text = text_of(text_col)
    scanned = durable(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.concat(*(_matches(text, k, part) for k, part in enumerate(PARTS))).alias("hits"),
    ))
    parts = _positions(scanned)
    spans = parts.filter(~F.col("weak")).unionByName(_linked(parts, scope))
    per_row = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end", "weak")))
        .alias("spans"))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint,weak:boolean>>")
    return scanned.join(per_row, "row", "left").select(
        "doc_id", "text_sha256", F.coalesce("spans", none).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", scope: int = SCOPE,
                   mask: str = MASK, size_col: str | None = None) -> DataFrame:
    """``docs`` with every credential span of ``text_col`` replaced by ``mask``.

    All rows and columns stay; texts without secrets, nulls included, are
    unchanged.  Overlapping spans give one mask.  ``size_col`` names a column
    with the length of the text, which follows the change.
    """
    found = find_secrets(docs, text_col, text_col, scope).filter(F.size("spans") > 0)
    by_start = Window.partitionBy("text_sha256").orderBy("start", "end")
    covered = F.coalesce(
        F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = (
        found.select("text_sha256", F.explode("spans").alias("span"))
        .select("text_sha256", "span.start", "span.end").distinct()
        .withColumn("covered", covered)
        .groupBy("text_sha256")
        .agg(
            F.array_sort(F.collect_list(F.when(
                F.col("start") >= F.col("covered"),
                F.struct(F.col("covered").alias("start"),
                         (F.col("start") - F.col("covered")).alias("size")),
            ))).alias("_kept"),
            F.max("end").alias("_tail"),
        )
    )
    text = F.col(f"doc.{text_col}").cast("string")
    start = lambda at: (at + 1).cast("int")
    redacted = F.concat(
        F.array_join(F.transform("_kept", lambda k: F.concat(
            F.substring(text, start(k["start"]), k["size"].cast("int")), F.lit(mask))), ""),
        F.substring(text, start(F.col("_tail")), F.length(text)),
    )
    whole = docs.select(F.struct("*").alias("doc"), F.sha2(text_of(text_col), 256).alias("text_sha256"))
    changed = F.col("doc").withField(text_col, redacted)
    if size_col:
        changed = changed.withField(size_col, F.length(redacted).cast(docs.schema[size_col].dataType))
    return (
        whole.join(broadcast_if_small(durable(pieces)), "text_sha256", "left")
        .select(F.when(F.col("_tail").isNull(), F.col("doc")).otherwise(changed).alias("doc"))
        .select("doc.*")
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of every document, with counts per strong kind."""
    found = find_secrets(read_corpus(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    strong = F.filter("spans", lambda s: ~s["weak"])
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_listed(strong), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["weak"])).cast("long").alias("n_linked"),
    )
