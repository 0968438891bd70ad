"""Registry quality: golden records, duplicate keys, field completeness, tenant overlap.

Per-key choices use ``max`` over a struct whose leading fields encode the
preference. It is an ordinary aggregate with a map-side partial step, so a key
held by a third of all rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.columns import lenient_date, normalised_key, ratio, strict_date
from rxlake.operators.curate import REGISTRY_COLUMNS

# Registry fields whose fill rate is reported per tenant.
COMPLETENESS_FIELDS = ["name", "specialty", "street", "street_no", "district", "city", "state",
                       "postal_code", "registered_on"]


def golden_record(registry: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One record per physician key: the latest strictly parsed registration wins.

    Records without a parsable registration date come last; ties go to the
    smallest ``prof_id``, then to the record itself (repeats are identical).
    Adds ``records``, the key's row count. ``columns`` limits the output to
    ``physician_id`` plus those columns; the record chosen is the same for any list.
    """
    keep = REGISTRY_COLUMNS if columns is None else ["physician_id", *columns]
    preference = F.struct(
        strict_date("registered_on").alias("registered"),
        (-F.col("prof_id")).alias("neg_prof_id"),
        F.struct(*REGISTRY_COLUMNS).alias("record"),
    )
    return (registry.where(F.col("physician_id").isNotNull())
            .groupBy("physician_id")
            .agg(F.max(preference).alias("best"), F.count(F.lit(1)).alias("records"))
            .select(*[F.col(f"best.record.{c}").alias(c) for c in keep], "records"))


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Keys held by two or more rows, with distinct records, exact repeats, tenants, specialties."""
    distinct_rows = (registry.where(F.col("physician_id").isNotNull())
                     .groupBy(*REGISTRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    return (distinct_rows.groupBy("physician_id")
            .agg(F.sum("copies").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("tenant").alias("tenants"),
                 F.count_distinct("specialty").alias("specialties"))
            .where(F.col("row_count") >= 2)
            .select("physician_id", "row_count", "distinct_rows",
                    (F.col("row_count") - F.col("distinct_rows")).alias("exact_repeats"),
                    "tenants", "specialties"))


def registry_completeness_by_tenant(raw_registry: DataFrame,
                                    fields: list[str] = COMPLETENESS_FIELDS) -> DataFrame:
    """Per tenant and field: rows, rows with the field filled and the filled fraction."""
    counts = raw_registry.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(c) for c in fields])
    stacked = counts.unpivot(["tenant", "row_count"], fields, "column_name", "present")
    return stacked.select("tenant", "column_name", "row_count",
                          F.col("present").cast("long").alias("present"),
                          ratio("present", "row_count").alias("fraction"))


def tenant_overlap(registry: DataFrame) -> DataFrame:
    """For each pair of tenants, the physicians both registries hold.

    Physicians are first reduced to their set of tenants, and identical sets
    are counted together, so tenant pairs are formed once per distinct set
    rather than once per physician.
    """
    sets = (registry.where(F.col("tenant").isNotNull() & F.col("physician_id").isNotNull())
            .groupBy("physician_id")
            .agg(F.array_sort(F.collect_set("tenant")).alias("tenants"))
            .where(F.size("tenants") >= 2)
            .groupBy("tenants").agg(F.count(F.lit(1)).alias("physicians")))
    pairs = (sets.select("physicians", F.posexplode("tenants").alias("i", "tenant_a"), "tenants")
             .select("physicians", "tenant_a",
                     F.explode(F.slice("tenants", F.col("i") + 2, F.size("tenants"))).alias("tenant_b")))
    return pairs.groupBy("tenant_a", "tenant_b").agg(F.sum("physicians").cast("long").alias("shared"))


def tenant_conflicts(registry: DataFrame) -> DataFrame:
    """For each pair of tenants, how many physicians both hold and on how many their records disagree.

    A tenant's values of a field are all those it holds for the physician. Two tenants
    disagree when both have a value and none is common. Tenant pairs are formed per
    physician, from one row per tenant.
    """
    fields = {"specialty": F.col("specialty"), "state": F.col("state"), "category": F.col("category"),
              "registered": lenient_date(F.substring("registered_on", 1, 10))}
    held = (registry.where(F.col("tenant").isNotNull() & F.col("physician_id").isNotNull())
            .groupBy("physician_id", "tenant")
            .agg(*[F.collect_set(c).alias(name) for name, c in fields.items()])
            .groupBy("physician_id")
            .agg(F.array_sort(F.collect_list(F.struct("tenant", *fields))).alias("held"))
            .where(F.size("held") >= 2))
    pairs = (held.select("held", F.posexplode("held").alias("i", "a"))
             .select("a", F.explode(F.slice("held", F.col("i") + 2, F.size("held"))).alias("b")))

    def conflicts(name: str):
        a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
        return F.count_if((F.size(a) > 0) & (F.size(b) > 0) & ~F.arrays_overlap(a, b)).alias(f"{name}_conflicts")

    return (pairs.groupBy(F.col("a.tenant").alias("tenant_a"), F.col("b.tenant").alias("tenant_b"))
            .agg(F.count(F.lit(1)).alias("shared"), *[conflicts(name) for name in fields]))


def physician_crosswalk(registry: DataFrame, visits: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Every spelling of a physician key in the three tables with the registry key it stands for.

    Spellings are equal without white space, case and leading zeros. The registry key
    with the most rows represents them, ties going to the smallest text; it is NULL
    when the registry holds none of them.
    """
    tables = {"registry_rows": registry, "visit_rows": visits, "rx_rows": prescriptions}
    found = None
    for name, rows in tables.items():
        counts = (rows.where(F.col("physician_id").isNotNull()).groupBy("physician_id")
                  .agg(*[(F.count(F.lit(1)) if c == name else F.lit(0).cast("long")).alias(c) for c in tables]))
        found = counts if found is None else found.unionByName(counts)
    keys = (found.groupBy("physician_id").agg(*[F.sum(c).alias(c) for c in tables])
            .withColumn("spelling", normalised_key("physician_id")))
    first = F.min(F.struct(-F.col("registry_rows"), F.col("physician_id").alias("id")))
    canonical = (keys.where(F.col("registry_rows") > 0).groupBy("spelling").agg(first.alias("first"))
                 .select("spelling", F.col("first.id").alias("canonical_id")))
    return keys.join(canonical, "spelling", "left").select("physician_id", "canonical_id", *tables)
