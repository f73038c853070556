"""SIM inventory from the landed SIM-list pages and SIM detail records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from simledger import config
from simledger.functions.columns import derive_ctn
from simledger.schemas import SIM_ELEMENT

SIM_FIELDS = ["iccid", "id", "imsi", "msisdn", "status", "workflow_status"]
INVENTORY_COLUMNS = ["list", "iccid", "id", "imsi", "msisdn", "status", "workflow_status", "tariff",
                     "mno_account", "ctn"]


def sim_list_rows(pages: DataFrame, supplier: str = "WL") -> DataFrame:
    """One row per listed SIM of a supplier's pages, with page and 0-based position."""
    return (
        pages.filter(F.col("supplier") == supplier)
        .select("page_id", "fetched_at", F.posexplode("sims").alias("pos", "_sim"))
        .filter(F.col("_sim").isNotNull())
        .select("page_id", F.col("pos").cast("bigint").alias("pos"), "fetched_at",
                *[F.col(f"_sim.{c}").alias(c) for c in SIM_FIELDS])
    )


def listed_sims(pages: DataFrame, supplier: str) -> DataFrame:
    """Distinct SIM elements of a supplier's pages (an element listed on two pages counts once)."""
    return (
        pages.filter(F.col("supplier") == supplier)
        .select(F.explode("sims").alias("_sim"))
        .filter(F.col("_sim").isNotNull())
        .select(*[F.col(f"_sim.{c}").alias(c) for c in SIM_FIELDS])
        .distinct()
    )


def sim_tariffs(details: DataFrame) -> DataFrame:
    """(iccid, tariff, mno_account) per distinct detail record.

    A record with no active connection, tariff, MNO account or MNO is INACTIVE with MNO N/A;
    otherwise the names are taken as given, nulls included.
    """
    d = details.distinct()
    missing = (
        F.col("active_connection").isNull()
        | F.col("active_connection.customer_tariff").isNull()
        | F.col("mno_account").isNull()
        | F.col("mno_account.mno").isNull()
    )
    inactive_tariff, inactive_mno = config.INACTIVE_TARIFF
    return d.select(
        "iccid",
        F.when(missing, F.lit(inactive_tariff)).otherwise(F.col("active_connection.customer_tariff.name")).alias("tariff"),
        F.when(missing, F.lit(inactive_mno)).otherwise(F.col("mno_account.mno.name")).alias("mno_account"),
    )


def sim_inventory(pages: DataFrame, details: DataFrame) -> DataFrame:
    """WL SIMs with tariff, MNO and billed number, plus the Intelligent list carved out of it.

    Every SIM with a detail record appears with list 'WL'; those whose MNO account is exactly the
    Intelligent MNO appear again with list 'Intelligent'.
    """
    sims = listed_sims(pages, "WL").join(sim_tariffs(details).hint("merge"), "iccid", "inner")
    base = sims.withColumn("ctn", derive_ctn("imsi", "msisdn", "mno_account"))
    wl = base.withColumn("list", F.lit("WL"))
    intelligent = base.filter(F.col("mno_account") == config.INTELLIGENT_MNO).withColumn("list", F.lit("Intelligent"))
    return wl.select(*INVENTORY_COLUMNS).unionByName(intelligent.select(*INVENTORY_COLUMNS))


def pages_from_responses(responses: DataFrame, supplier: str) -> DataFrame:
    """SIM-list pages from a supplier's JSON responses, one document per row in the column `value`."""
    sims = F.variant_get(F.parse_json("value"), "$.sims", ArrayType(SIM_ELEMENT, True).simpleString())
    return responses.select(F.lit(supplier).alias("supplier"), sims.alias("sims"))


def details_from_responses(responses: DataFrame) -> DataFrame:
    """SIM detail records from JSON responses, one document per row in the column `value`.

    A missing name says that the SIM has no tariff or MNO at all, like a missing parent, so the parent
    is null then; a name that is present and null is kept as such.  `document` has the response in one
    spelling, so that responses which differ only in key order or white space are equal rows.
    """
    parsed = responses.select(F.parse_json("value").alias("response"))

    def name(path: str) -> Column:
        # A missing key gives null; a null value gives the variant null, which is not null itself.
        found = F.variant_get("response", path, "variant")
        return F.when(found.isNotNull(), F.struct(F.variant_get("response", path, "string").alias("name")))

    return parsed.select(
        F.variant_get("response", "$.iccid", "string").alias("iccid"),
        F.struct(name("$.active_connection.customer_tariff.name").alias("customer_tariff")).alias("active_connection"),
        F.struct(name("$.mno_account.mno.name").alias("mno")).alias("mno_account"),
        F.to_json("response").alias("document"),
    )


def eseye_sim_list(pages: DataFrame) -> DataFrame:
    """Distinct SIM elements of the Eseye pages with the number of pages listing each."""
    return (
        pages.filter(F.col("supplier") == "Eseye")
        .select("page_id", F.explode("sims").alias("_sim"))
        .filter(F.col("_sim").isNotNull())
        .select("page_id", *[F.col(f"_sim.{c}").alias(c) for c in SIM_FIELDS])
        .groupBy(*SIM_FIELDS)
        .agg(F.countDistinct("page_id").alias("pages"))
    )
