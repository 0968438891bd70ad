"""Find credentials in texts, with their parts linked when they stand close together.

Only DataFrame functions run here. A match's place follows from the lengths of the text between
matches, so one pass of each pattern gives all offsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.common import free_name, quoted
from rxlake.llm.fingerprints import bound

# A value named as a secret; the second pattern group is the value.
_NAMED = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
_VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGN = f"(?i){_NAMED}({_VALUE}+)"
ASSIGN_LEAST = 12
# Strong patterns, and weak ones that count only near a complementary part.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KEY = r"(?<![A-Za-z0-9/+])(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])[A-Za-z0-9/+]{32,}={0,2}"
ENDPOINT = (
    r"(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"
    r"|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?(?![\d.])"
)
KINDS = ("assign", "access", "hex", "key", "endpoint")
BASE_KINDS = KINDS[:3]
# Parts belong together when at most this many characters lie between them.
SCOPE_CHARS = 200
# Characters per block when a text is put together anew.
BLOCK_CHARS = 512
SPANS = "array<struct<start:long,place:int,end:long,kind:string>>"


def _matches(text: Column, kind: str, pattern: str, when: Column) -> Column:
    """(kind, number, characters since the last match, length, reported) of each match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else found
    rows = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), value.alias("value")),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("number"),
            F.length(x.gap).cast("long").alias("gap"),
            F.length(x.hit).cast("long").alias("size"),
            (F.length(x.value) >= (ASSIGN_LEAST if kind == "assign" else 1)).alias("whole"),
        ),
    )
    return F.when(when, F.filter(rows, lambda r: r["size"].isNotNull()))


def _near(kinds: tuple[str, ...], forward: Window, backward: Window) -> Column:
    """Whether a part of one of `kinds` ends or starts within the scope of this row."""
    own = F.col("kind").isin(*kinds)
    before = F.max(F.when(own, F.col("end"))).over(forward)
    after = F.min(F.when(own, F.col("start"))).over(backward)
    return F.coalesce(F.col("start") - before <= SCOPE_CHARS, F.lit(False)) | F.coalesce(
        after - F.col("end") <= SCOPE_CHARS, F.lit(False)
    )


def _parts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Where each part of each text stands, its place among the kinds, and whether it is reported.

    Each text also has a row of an empty kind, which counts the copies of its document. Texts of
    one id are told apart by their digest.
    """
    text = F.coalesce(quoted(text_col), F.lit(""))
    named, known = text.rlike(ASSIGN), text.contains("AKIA")
    parts = documents.select(quoted(id_col).alias("id"), text.alias("text")).select(
        "id", "text", *[test.alias(name) for name, test in (("named", named), ("known", known))]
    )
    text, named, known = F.col("text"), F.col("named"), F.col("known")
    tests = {
        "assign": (ASSIGN, named),
        "access": (ACCESS, known),
        "hex": (HEX, text.rlike(HEX)),
        "key": (KEY, known),
        "endpoint": (ENDPOINT, named | known),
    }
    found = [F.coalesce(_matches(text, k, p, w), F.array()) for k, (p, w) in tests.items()]
    rows = parts.select("id", F.concat(*found).alias("parts"), "text").select(
        "id",
        # Tells apart rows that share an id; rows without parts need no telling apart.
        F.when(F.size("parts") > 0, F.xxhash64("text")).alias("digest"),
        F.explode(
            F.concat(
                F.array(
                    F.struct(
                        F.lit("").alias("kind"),
                        F.lit(0).alias("number"),
                        F.lit(0).cast("long").alias("gap"),
                        F.lit(0).cast("long").alias("size"),
                        F.lit(False).alias("whole"),
                    )
                ),
                "parts",
            )
        ).alias("part"),
    )
    rows = rows.select("id", "digest", "part.*").repartition("id", "digest")
    once = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))

    document = Window.partitionBy("id", "digest")
    placed = once.withColumn(
        "end",
        F.sum(F.col("gap") + F.col("size")).over(
            Window.partitionBy("id", "digest", "kind").orderBy("number")
        ),
    ).withColumn("start", F.col("end") - F.col("size"))
    # A match too short to report takes no part in links either.
    placed = placed.filter(F.col("whole") | (F.col("kind") == ""))
    forward = document.orderBy("start", "end", "kind")
    backward = document.orderBy(F.desc("start"), F.desc("end"), F.desc("kind"))
    near_access = _near(("access",), forward, backward)
    near_any = _near(("access", "assign"), forward, backward)
    linked = placed.withColumn("near_access", near_access).withColumn("near_any", near_any)
    kept = (
        F.col("kind").isin(*BASE_KINDS)
        | ((F.col("kind") == "key") & F.col("near_access"))
        | ((F.col("kind") == "endpoint") & F.col("near_any"))
    )
    place = reduce(
        lambda rest, k: F.when(F.col("kind") == k[1], k[0]).otherwise(rest),
        enumerate(KINDS),
        F.lit(len(KINDS)),
    )
    return linked.withColumn("kept", kept).withColumn("place", place)


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every document: where credentials start and end, in characters.

    Spans of kinds `assign`, `access` and `hex` stand on their own. A `key` (a long mixed token)
    is reported only within SCOPE_CHARS of an access identifier, an `endpoint` only within that
    distance of an access identifier or an assigned secret: an interval join of the parts of each
    text, done by running minima and maxima over the sorted parts. Null and empty texts have no
    spans; repeated rows are each returned; other columns are ignored.
    """
    span = F.struct("start", "place", "end", "kind")
    spans = _parts(documents, id_col, text_col).groupBy("id", "digest").agg(
        F.sort_array(F.collect_list(F.when(F.col("kept"), span))).alias("spans"),
        F.max(F.when(F.col("kind") == "", F.col("copies"))).alias("copies"),
    )
    return spans.select(
        F.col("id").alias(id_col),
        "spans",
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _masked(text: Column, marks: Column) -> Column:
    """The text with each marked stretch replaced by its mask; overlapping ones share the first.

    The text is cut into blocks once, so that no piece is searched for from the start.
    """

    def joined(blocks: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK_CHARS).cast("int")
            count = F.floor(end / BLOCK_CHARS).cast("int") - first + 1
            near = F.array_join(F.slice(blocks, first + 1, count), "")
            skip, size = (start % BLOCK_CHARS).cast("int"), (end - start).cast("int")
            return F.substring(near, skip + 1, size)

        def replaced(m: Column) -> Column:
            name = F.regexp_extract(piece(m.start, m.end), f"(?i)^{_NAMED}", 0)
            mask = F.when(m.kind == "assign", F.concat(name, F.lit("[SECRET]"))).otherwise(
                F.concat(F.lit("["), F.upper(m.kind), F.lit("]"))
            )
            return F.when(m.start >= m.covered, F.concat(piece(m.covered, m.start), mask))

        rest = piece(F.array_max(F.transform(marks, lambda m: m.end)), F.length(text).cast("long"))
        return F.concat(F.array_join(F.transform(marks, replaced), ""), rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return bound(blocks, joined)


def redact(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the credentials in their texts masked, all else unchanged.

    Named secrets keep their name. Of keys and endpoints, only those that `find_secrets` links are
    masked. Texts without credentials stay as they are.
    """
    text = quoted(text_col)
    # Only texts that name or hold an identifier can have linked parts; the rest skip the join.
    may_link = F.coalesce(text.rlike(ASSIGN) | text.contains("AKIA"), F.lit(False))
    candidates = documents.filter(may_link)
    marks, linked_id, digest = (free_name(documents, n) for n in ("marks", "linked_id", "digest"))
    earlier = Window.partitionBy("id", "digest").orderBy("start", "place", "end")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0).cast("long"))
    found = _parts(candidates, id_col, text_col).filter("kept").withColumn("covered", covered)
    mark = F.struct("start", "place", "end", "kind", "covered")
    linked = (
        found.groupBy(F.col("id").alias(linked_id), F.col("digest").alias(digest))
        .agg(
            F.sort_array(F.collect_list(mark)).alias(marks),
            F.max(~F.col("kind").isin(*BASE_KINDS)).alias("weak"),
        )
        .filter("weak")
        .drop("weak")
    )
    same = quoted(id_col).eqNullSafe(F.col(linked_id)) & (F.xxhash64(text) == F.col(digest))
    joined = candidates.join(linked, same, "left")
    masked = F.when(F.col(marks).isNotNull(), _masked(text, F.col(marks))).otherwise(text)
    joined = joined.withColumn(text_col, masked).drop(marks, linked_id, digest)
    every = joined.unionByName(documents.filter(~may_link))
    value = f"(?i)({_NAMED}){_VALUE}{{{ASSIGN_LEAST},}}"
    masked = F.regexp_replace(text, F.lit(value), F.lit("$1[SECRET]"))
    masked = F.regexp_replace(masked, F.lit(ACCESS), F.lit("[ACCESS]"))
    return every.withColumn(text_col, F.regexp_replace(masked, F.lit(HEX), F.lit("[HEX]")))
