"""Secret scanning with corpus-wide ownership frequency, in SQL functions only.

Every text is searched for credential-like spans. What a span hides is then
counted over the whole corpus: a value that many owners hold is an example
copied from documentation, a value of a single owner looks live. Free-standing
tokens are reported only while they look live, as their form alone proves
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogauge.session import checkpoint_root

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"(AKIA)[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
# Free-standing tokens: long runs that mix digits, lower and upper case.
TOKEN = r"(?<![A-Za-z0-9_+/-])(?=[a-z_+/-]*+[A-Z0-9])[A-Za-z0-9_+/-]{28,}+"

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "owned")


def _spans(text: Column, kind: str, pattern: str, value_group: int, keep=None) -> Column:
    """Matches of ``pattern`` as an array of (start, kind_no, end, kind, value, value_start).

    The value is hashed and ends where its match ends. Positions count code points. They follow from the lengths of the matches
    and of the pieces of text between them.
    """
    regex = F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    value = F.regexp_extract_all(text, regex, F.lit(value_group)) if value_group else whole
    empty = F.expr("cast(array() as array<struct<start:bigint,end:bigint,value:string>>)")

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        row = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(row)).alias("out"))

    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)).alias("gap"),
        whole.alias("hit"),
        value.alias("value"),
    )
    zero = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("out"))
    found = F.when(F.regexp_like(text, regex), F.aggregate(parts, zero, step, lambda acc: acc["out"])).otherwise(empty)
    return F.transform(
        F.filter(found, lambda s: keep(s["value"])) if keep else found,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind_no"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.sha2(s["value"], 256).alias("value"),
            (s["end"] - F.length(s["value"])).alias("value_start"),
        ),
    )


def _mixed(value: Column) -> Column:
    return (F.regexp_like(value, F.lit("[0-9]")) & F.regexp_like(value, F.lit("[a-z]"))
            & F.regexp_like(value, F.lit("[A-Z]")))


def candidate_spans(text: Column) -> Column:
    """All credential-like spans of a text, null texts having none."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(
        _spans(text, "assign", ASSIGNMENT, 2, lambda value: F.length(value) >= 6),
        _spans(text, "access", ACCESS_KEY, 0),
        _spans(text, "hex", HEX, 0),
        _spans(text, "owned", TOKEN, 0, _mixed),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def scan(documents: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
         copied_from: int = 3) -> DataFrame:
    """One row per document: its secret spans and how many of them look live.

    A value that at least ``copied_from`` distinct owners hold is a copied
    example, any other value looks live. Patterned spans (``assign``,
    ``access``, ``hex``) are always reported; a free-standing token is added
    as ``owned`` if it looks live and no patterned span covers it.

    Columns: key, ``n_assign``, ``n_access``, ``n_hex``, ``base`` and ``spans``
    (arrays of the structs of ``candidate_spans``), ``live`` (the hashed values
    that look live), ``n_live``, ``n_copied`` and ``text_hash``.
    Null and empty texts have no spans. A null owner counts as one owner. Rows
    with a repeated key are each reported with their own spans.
    """
    checkpoint_root(documents.sparkSession)
    found = (
        documents.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"), F.col(owner).cast("string").alias("_owner"),
                         candidate_spans(F.col(text)).alias("_found"))
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    held = found.select("_row", F.coalesce("_owner", F.lit("")).alias("_owner"), F.explode("_found").alias("_span"))
    # One row per value and owner first: a value copied a million times sends
    # one row per task.
    owners = (
        held.groupBy(F.col("_span.value").alias("_value"), "_owner").agg(F.count("*").alias("_n"))
        .groupBy("_value").agg(F.count("*").alias("_owners"))
    )
    judged = (
        held.join(owners, held["_span.value"] == owners["_value"])
        .groupBy("_row")
        .agg(F.collect_set(F.when(F.col("_owners") < copied_from, F.col("_value"))).alias("_live"))
    )
    none = F.expr("cast(array() as array<string>)")
    base = F.filter("_found", lambda s: s["kind"] != "owned")
    added = F.filter(
        "_found",
        lambda s: (s["kind"] == "owned") & F.array_contains(F.coalesce("_live", none), s["value"])
        & ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    out = (
        found.join(judged, "_row", "left")
        .withColumn("_base", base)
        .withColumn("_spans", F.concat("_base", added))
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    live = F.size(F.filter("_spans", lambda s: F.array_contains(F.coalesce("_live", none), s["value"])))
    return out.select(
        F.col("_key").alias(key), count("assign"), count("access"), count("hex"),
        F.array_sort("_base").alias("base"), F.array_sort("_spans").alias("spans"), F.coalesce("_live", none).alias("live"),
        live.cast("long").alias("n_live"), (F.size("_spans") - live).cast("long").alias("n_copied"),
        F.col("_hash").alias("text_hash"),
    )


def digest(scanned: DataFrame) -> DataFrame:
    """The scan with its spans written as text, ``kind:start:end`` joined by commas."""
    return scanned.select(
        *[c for c in scanned.columns if c not in ("base", "spans", "live", "n_live", "n_copied", "text_hash")],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        "n_live", "n_copied",
    )


def mask(documents: DataFrame, scanned: DataFrame, key: str = "doc_id", text: str = "text",
         live: str = "[SECRET]", copied: str = "[EXAMPLE]") -> DataFrame:
    """The documents with the values of all spans of ``scan`` replaced in their text.

    Values that look live and copied examples get different marks. Of spans
    that overlap, the first is replaced and the others are left out with it.
    Rows without a key are masked too.
    """
    found = scanned.where("size(spans) > 0").select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"),
        F.col("live").alias("_live")).dropDuplicates(["_key", "_hash"])

    whole = F.col("_doc")[text]

    def part(start: Column, end: Column) -> Column:
        return F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))

    def step(acc: Column, span: Column) -> Column:
        word = F.when(F.array_contains("_live", span["value"]), live).otherwise(copied)
        replaced = F.concat(acc["out"], part(acc["at"], span["value_start"]), word)
        ahead = span["value_start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.when(ahead, replaced).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = F.length(whole).cast("bigint")
    clean = F.aggregate("_spans", start, step, lambda acc: F.concat(acc["out"], part(acc["at"], rest)))
    # The row travels as one column, so that none of its columns can clash.
    rows = documents.select(F.struct("*").alias("_doc"), F.xxhash64(text).alias("_text_hash"))
    masked = F.when(F.col("_spans").isNull(), whole).otherwise(clean)
    return rows.join(found, F.col("_doc")[key].eqNullSafe(F.col("_key")) & (F.col("_text_hash") == F.col("_hash")), "left").select(
        F.col("_doc").withField(text, masked).alias("_doc")).select("_doc.*")
