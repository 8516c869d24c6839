"""Manual edit requests that delete instruments or rename their figis."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.joins import skew_safe_join
from chandlery.operators.keys import first_per_key, union_all
from chandlery.runtime import checkpointed
from chandlery.schemas import INT, LONG


def get_figis_to_delete(edits: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the figis of existing instruments that have a ``'delete'`` request."""
    requested_figis = (
        edits.where(F.col("edit_type") == "delete").select("figi").distinct()
    )
    return instruments.select("figi").join(requested_figis, "figi", "semi")


def validate_renames(
    edits: DataFrame, instruments: DataFrame, child_tables: Iterable[DataFrame]
) -> DataFrame:
    """Return every ``'rename'`` request with its ``refusal`` reason, null for those that can be applied together.

    The figi must exist in ``instruments``, and the new figi must not exist there or in any of the ``child_tables``.
    Conflicts between valid requests are resolved by keeping the earliest per figi, then the earliest per new figi.
    """
    requests = edits.where(F.col("edit_type") == "rename").select(
        "edit_id", "figi", "new_figi"
    )
    known_figis = instruments.select("figi", F.lit(True).alias("known"))
    all_figis = union_all(
        table.select(F.col("figi").alias("new_figi"))
        for table in (instruments, *child_tables)
    )
    used_figis = checkpointed(all_figis.distinct().withColumn("taken", F.lit(True)))
    validation_error = (
        F.when(F.col("known").isNull(), "unknown figi")
        .when(F.col("new_figi").isNull(), "no new figi")
        .when(F.col("taken"), "new figi in use")
    )
    joined = skew_safe_join(
        skew_safe_join(requests, known_figis, ["figi"], "left"),
        used_figis,
        ["new_figi"],
        "left",
    )
    validated = joined.select(*requests.columns, validation_error.alias("objection"))

    first_per_figi = first_per_key(
        validated.where(F.col("objection").isNull()), ["figi"], ["edit_id"]
    )
    accepted = first_per_figi.groupBy("new_figi").agg(
        F.min("edit_id").alias("edit_id"), F.lit(True).alias("wins")
    )
    reason = F.when(
        F.col("wins").isNull(),
        F.coalesce("objection", F.lit("conflicts with an earlier request")),
    )
    return validated.join(accepted.drop("new_figi"), "edit_id", "left").select(
        *requests.columns, reason.alias("refusal")
    )


def with_renamed_figis(df: DataFrame, renames: DataFrame) -> DataFrame:
    """Replace each figi listed in ``renames`` with its ``new_figi``."""
    joined = skew_safe_join(df, renames.select("figi", "new_figi"), ["figi"], "left")
    return joined.withColumn("figi", F.coalesce("new_figi", "figi")).select(*df.columns)


def resolve_chains(edits: DataFrame) -> DataFrame:
    """Resolve each figi to its ``final_figi`` by transitively following the earliest rename of each figi.

    Pointer jumping doubles the path length on every iteration, so a chain of a million renames takes twenty
    iterations. If an iteration resolves no path, the remaining paths are ``cyclic``.
    """
    requests = edits.where(
        (F.col("edit_type") == "rename") & F.col("new_figi").isNotNull()
    )
    edges = requests.groupBy("figi").agg(
        F.min_by("new_figi", "edit_id").alias("reached")
    )
    edge_sources = edges.select(
        F.col("figi").alias("reached"), F.lit(True).alias("continues")
    )
    paths = checkpointed(
        skew_safe_join(edges, edge_sources, ["reached"], "left").select(
            "figi",
            "reached",
            F.lit(1).cast(LONG).alias("hops"),
            F.col("continues").isNull().alias("ended"),
        )
    )

    previous_count = None
    unresolved_count = paths.where("NOT ended").count()
    while unresolved_count not in (0, previous_count):
        paths = checkpointed(_jump_pointers(paths))
        previous_count = unresolved_count
        unresolved_count = paths.where("NOT ended").count()

    is_resolved = F.col("ended")
    return paths.select(
        "figi",
        F.when(is_resolved, F.col("reached")).alias("final_figi"),
        F.when(is_resolved, F.col("hops")).cast(INT).alias("hops"),
        (~is_resolved).alias("cyclic"),
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.toDF("reached", "next_reached", "next_hops", "next_ended")
    extended = skew_safe_join(paths.where("NOT ended"), successors, ["reached"]).select(
        "figi",
        F.col("next_reached").alias("reached"),
        (F.col("hops") + F.col("next_hops")).alias("hops"),
        F.col("next_ended").alias("ended"),
    )
    return paths.where("ended").unionByName(extended).hint("rebalance", "figi")
