"""Audits for duplicate customers and SIMs, and for province assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    nullif,
    pmod,
    size,
    struct,
    substr,
    trim,
    when,
    xxhash64,
)

from mastlake.operators.graphs import connected_components
from mastlake.operators.joins import broadcast_if_small, materialize_lookup
from mastlake.operators.ranking import most_frequent
from mastlake.operators.similarity import find_one_edit_pairs
from mastlake.plans.party import project_party, replay_parties
from mastlake.plans.usage import usage_records
from mastlake.schemas import PARTY_COLUMNS
from mastlake.sources.dataset import Dataset
from mastlake.sources.scratch import materialize

_NAME_COLUMNS = ("first_name", "city", "last_name")


def find_changed_customer_ids(parties: DataFrame, export: DataFrame) -> DataFrame:
    """Return the customer ids whose set of distinct rows would change if `export` replaced `parties`."""
    old_df = parties.select(*PARTY_COLUMNS)
    new_df = project_party(export)
    change_type = when(col("old_rows") == 0, "added").when(
        col("new_rows") == 0, "removed"
    )
    return (
        old_df.withColumn("is_new", lit(False))
        .union(new_df.withColumn("is_new", lit(True)))
        .dropna(subset="id")
        .groupBy(*PARTY_COLUMNS)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .groupBy("id")
        .agg(
            count_if("in_old").alias("old_rows"),
            count_if("in_new").alias("new_rows"),
            bool_or(col("in_old") != col("in_new")).alias("differs"),
        )
        .filter("differs")
        .select(
            "id",
            change_type.otherwise("changed").alias("change"),
            "old_rows",
            "new_rows",
        )
    )


def resolve_wilayas(parties: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the canonical province code and name for each party's `wilaya` (a name or a postal prefix).

    Valid codes come from the raw cell table, and each code maps to its most frequent name there.
    """
    valid_cells = cells.filter(col("code_wilaya").rlike(r"^[0-9]{2}\z"))
    provinces = most_frequent(valid_cells, ["code_wilaya"], "wilaya").toDF(
        "wilaya_code", "wilaya_name"
    )
    province_lookup = (
        provinces.selectExpr(
            "*",
            "posexplode(array(wilaya_code, lower(wilaya_name))) AS (rank, spelling)",
        )
        .groupBy("spelling")
        .agg(F.min(struct("rank", "wilaya_code", "wilaya_name")).alias("province"))
    )
    return (
        parties.withColumn("spelling", lower(trim("wilaya")))
        .join(broadcast_if_small(province_lookup), "spelling", "left")
        .select(*parties.columns, "province.wilaya_code", "province.wilaya_name")
    )


def party_wilaya_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the party table's province names and postal prefixes to a canonical code and name."""
    dataset = Dataset(spark, data_dir)
    parties = replay_parties(
        dataset.table("party_extract"), dataset.table("subscription_messages")
    )
    return resolve_wilayas(parties.select("id", "wilaya"), dataset.table("cell_sites"))


def find_duplicate_candidates(
    parties: DataFrame, ids_per_block: int = 500
) -> DataFrame:
    """Return all id pairs with the same first name and city whose last names are within edit distance 1.

    Matching runs on names rather than individual customers, so only matching id pairs are generated.
    To handle skew, ids with a common name are hashed into blocks, and block pairs are repartitioned.
    """
    name_cols = (
        nullif(lower(trim(name)), lit("")).alias(name) for name in _NAME_COLUMNS
    )
    customers = materialize(
        parties.filter(col("id") != "").select("id", *name_cols).dropna().distinct()
    )
    num_blocks = ceil(count("*") / ids_per_block).alias("blocks")
    skewed_names = (
        customers.groupBy(*_NAME_COLUMNS).agg(num_blocks).filter("blocks > 1")
    )
    blocks = materialize(
        customers.join(materialize_lookup(skewed_names), list(_NAME_COLUMNS), "left")
        .groupBy(
            *_NAME_COLUMNS,
            pmod(xxhash64("id"), coalesce("blocks", lit(1))).alias("block"),
        )
        .agg(collect_list("id").alias("ids"))
    )

    shared_names = (
        blocks.groupBy(*_NAME_COLUMNS)
        .agg(F.sum(size("ids")).alias("bearers"))
        .filter("bearers > 1")
    )
    exact_matches = shared_names.selectExpr(
        "first_name", "city", "last_name AS left", "last_name AS right"
    )
    matches = exact_matches.unionByName(
        find_one_edit_pairs(blocks, ["first_name", "city"], "last_name")
    )
    for side in ("left", "right"):
        side_blocks = blocks.toDF(
            "first_name", "city", side, f"{side}_block", f"{side}_ids"
        )
        # Force a sort-merge join to prevent a broadcast: the blocks hold every customer, even if small on disk.
        matches = matches.join(side_blocks.hint("merge"), ["first_name", "city", side])
    return (
        matches.filter("left != right OR left_block <= right_block")
        .selectExpr("left_ids", "right_ids", "int(left != right) AS edits")
        .repartition(parties.sparkSession.sparkContext.defaultParallelism)
        .select(explode("left_ids").alias("one"), "right_ids", "edits")
        .select("one", explode("right_ids").alias("other"), "edits")
        .filter(col("one") != col("other"))
        .groupBy(
            least("one", "other").alias("id_a"), greatest("one", "other").alias("id_b")
        )
        .agg(F.min("edits").alias("edits"))
    )


def party_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers stored under different ids, which inflate customer counts."""
    return find_duplicate_candidates(Dataset(spark, data_dir).table("party_extract"))


def link_identities(records: DataFrame) -> DataFrame:
    """Cluster SIMs by shared devices and phone numbers; return each SIM's cluster id (smallest IMSI) and size.

    Devices and numbers are modeled as graph nodes, so one shared by n SIMs needs n edges instead of n^2.
    """
    sim_node, device_node, phone_node = (
        concat(lit(f"{prefix}:"), col_name)
        for prefix, col_name in (
            ("s", "servedimsi"),
            ("d", "device"),
            ("n", "servedmsisdn"),
        )
    )
    edges = (
        records.dropna(subset="servedimsi")
        .select("servedimsi", "device", "servedmsisdn")
        .distinct()
        .select(
            sim_node.alias("source"),
            explode(array(device_node, phone_node)).alias("target"),
        )
        .withColumn("target", coalesce("target", "source"))
    )
    sims = (
        connected_components(edges)
        .filter(col("node").startswith("s:"))
        .select(substr("node", lit(3)).alias("servedimsi"), "component")
    )
    clusters = sims.groupBy("component").agg(
        F.min("servedimsi").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return sims.join(materialize_lookup(clusters), "component").drop("component")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SIMs that share devices or phone numbers, to count unique users and detect SIM farms."""
    return link_identities(usage_records(spark, data_dir))
