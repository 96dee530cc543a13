"""Keeping a published star up to date with monthly deliveries.

Each delivery is merged into the stored facts and published as one refresh of
its own: changed years of the facts, the months they gained, what was set aside
and a line of the update log appear together. Years that a delivery does not
touch are taken over from the refresh before, not written again. A run that
stops goes on after the last delivery it published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import month_index_to_period, date_id_to_month_index
from wattline.operators import dimensions as D
from wattline.operators import merge as M
from wattline.operators.keys import number_rows
from wattline.operators.quality import quarantine_reason
from wattline.plans.jobs import full_refresh
from wattline.plans.star import STAR_TABLES, Star
from wattline.plans.warehouse import Warehouse, year_of
from wattline.session import stage

LOG, QUARANTINE = "update_log", "quarantine"
LOG_SCHEMA = ("batch_id bigint, table_name string, delivered bigint, rejected bigint, added bigint, changed bigint, "
              "row_count bigint")
# The merge of each fact, its table, its surrogate id, and where a delivery names area, sector, fuel and measure.
FACTS = [
    (M.GEN, "fact_gen", "gen_id", ["state_description", "sector_description", "fueltypeid", "generation"]),
    (M.PRICE, "fact_prices", "price_id", ["stateid", "sector_name", None, "price"]),
]


def monthly_update(star: Star, gen_updates: DataFrame, price_updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish one refresh per delivery, by ascending ``batch_id``, and return the update log.

    Where nothing is published yet, ``star`` is published first; a failed gate
    stops the job. Later deliveries replace earlier ones, also those with a
    later ``delivered_at``. Rows without a ``batch_id`` belong to no delivery.
    """
    if warehouse.latest_version(*STAR_TABLES) is None:
        full_refresh(star, warehouse)
    version = warehouse.latest_version(*STAR_TABLES)
    published = Star.from_warehouse(warehouse, version)
    batches = gen_updates.select("batch_id").union(price_updates.select("batch_id")).distinct().where("batch_id is not null")
    if LOG in warehouse.folders(version):
        batches = batches.join(warehouse.read(LOG, version), "batch_id", "left_anti")
    for (batch,) in sorted(batches.collect()):
        own = F.col("batch_id") == batch
        version = _publish_delivery(batch, [gen_updates.where(own), price_updates.where(own)], published, warehouse, version)
    spark = warehouse.spark
    return warehouse.read(LOG, version) if LOG in warehouse.folders(version) else spark.createDataFrame([], LOG_SCHEMA)


def _publish_delivery(batch: int, deliveries: list[DataFrame], published: Star, warehouse: Warehouse, version: str) -> str:
    """Merge one delivery into both facts of ``version`` and publish the result as the next version.

    ``published`` gives the dimensions that rows are looked up in; of them only months are added here.
    """
    folders = {name: list(own) for name, own in warehouse.folders(version).items()}
    tables, log, aside, months = {}, [], [], []
    for (spec, table, id_col, source), rows in zip(FACTS, deliveries, strict=True):
        area, sector, fuel, measure = [F.col(c) if c else F.lit(None).cast("string") for c in source]
        described = [F.lit(spec.feed).alias("feed"), "batch_id", "delivered_at", "period", area.alias("area"), sector.alias("sector"),
                     fuel.alias("fuel"), measure.alias("measure"), "reason"]
        checked = stage(quarantine_reason(spec.feed, rows, published), "checked")
        delivered, rejected = checked.agg(F.count("*"), F.count("reason")).first()
        accepted = stage(M.keyed_updates(spec, checked.where("reason is null").drop("reason"), published,
                                         keep=[F.struct("period", *[c for c in source if c]).alias("raw")]), "accepted")
        won = M.winners(spec, accepted)
        aside += [checked.where("reason is not null").select(*described),
                  M.conflicts(spec, accepted, won).select("raw.*", "batch_id", "delivered_at", "reason").select(*described)]
        fact = warehouse.read(table, version)
        merged, years = _merge_years(spec, id_col, won.where(~F.col("conflict")), fact, warehouse.root, folders[table])
        before, added, changed = fact.count(), 0, 0
        if merged is not None:
            added, changed = merged.agg(F.count_if("added"), F.count_if("changed")).first()
            new = number_rows(merged.where("added").drop(id_col), [F.col(c) for c in spec.grain], "number")
            tables[table] = (merged.where("not added").unionByName(new.withColumn(id_col, F.col("number") + before).drop("number"))
                             .select(*fact.columns).repartitionByRange(*spec.grain).sortWithinPartitions(*spec.grain))
            folders[table] = [f for f in folders[table] if _year(f) not in years]
            months.append(merged.where("added").select("date_id"))
        log.append((batch, table, delivered, rejected, added, changed, before + added))
    spark = warehouse.spark
    tables[LOG] = spark.createDataFrame(log, LOG_SCHEMA).coalesce(1)
    tables[QUARANTINE] = aside[0].unionByName(aside[1]).unionByName(aside[2]).unionByName(aside[3])
    known = warehouse.read("dim_date", version)
    for added_months in months:
        periods = added_months.distinct().join(known, "date_id", "left_anti").select(
            month_index_to_period(date_id_to_month_index("date_id")).alias("period"))
        known = known.unionByName(D.dim_date(stage(periods, "months")))
    tables["dim_date"] = known
    del folders["dim_date"]
    return warehouse.write_version(tables, by_year=[t for _, t, _, _ in FACTS], taken_over=folders)


def _year(folder: str) -> int | None:
    """The year that a folder of a fact holds; None where the fact was not cut into years."""
    name = folder.rsplit("/", 1)[-1]
    return int(name.removeprefix("year=")) if name.startswith("year=") else None


def _merge_years(spec: M.FeedSpec, id_col: str, won: DataFrame, fact: DataFrame, root: str,
                 folders: list[str]) -> tuple[DataFrame | None, set[int | None]]:
    """The touched years of a fact with the winners merged in, and ``added`` and ``changed`` for each row.

    Returns the years too, which this replaces; None if there is nothing to merge.
    """
    won = stage(won.select(*spec.grain, F.col(spec.measure_out).alias("_new"), F.lit(True).alias("_won")), "won")
    years = {row[0] for row in won.select(year_of("date_id")).distinct().collect()}
    if not years:
        return None, set()
    # A fact stored whole is written again in years.
    years |= {None} & {_year(f) for f in folders}
    touched = [f"{root}/{f}" for f in folders if _year(f) in years]
    stored = fact.sparkSession.read.schema(fact.schema).parquet(*touched) if touched else fact.limit(0)
    merged = stored.join(won, spec.grain, "full_outer")
    added, beaten = F.col(id_col).isNull(), F.coalesce("_won", F.lit(False))
    changed = ~added & beaten & ~F.col("_new").eqNullSafe(F.col(spec.measure_out))
    return stage(merged.select(id_col, *spec.grain, F.when(beaten, F.col("_new")).otherwise(F.col(spec.measure_out)).alias(spec.measure_out),
                               added.alias("added"), changed.alias("changed")), "merged"), years
