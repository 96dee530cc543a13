"""Storage round trips: CSV text, versioned replace, append, table lifecycle,
SQL over the star, and dense surrogate ids."""

import os

import pytest

from pyspark.sql import functions as F

from conftest import PRICE_COLS, text_frame
from test_golden import make_star
from wattline.operators import analyses as A
from wattline.operators.keys import number_rows
from wattline.plans import jobs as J
from wattline.plans import warehouse as W
from wattline.plans.star import Star
from wattline.sources.feeds import read_table


def test_csv_keeps_every_text_value(spark, scratch):
    # made-up rows holding the characters CSV handling tends to break
    rows = [("2020-01", "CA", 'Quote "inside", comma', "RES", "resi\ndential", "NA", "cents"),
            ("2020-02", " CA ", "Ñandú Área", "COM", "com", "  12.5 ", None),
            ("2020-03", "TX", "", "IND", "ind", "null", "c,c")]
    df = spark.createDataFrame(rows, ",".join(f"{c} string" for c in PRICE_COLS))
    path = os.path.join(scratch, "csv")
    W.write_csv(df, path)
    W.write_csv(df, path)   # a rewrite replaces the folder
    back = W.read_csv_text(spark, path, PRICE_COLS)
    got = sorted(tuple("" if v is None else v for v in r) for r in back.collect())
    want = sorted(tuple("" if v is None else v for v in r) for r in rows)
    assert got == want


def test_csv_round_trip_of_a_feed(spark, small_dir, scratch):
    price = read_table(spark, small_dir, "price_feed")
    path = os.path.join(scratch, "price")
    W.write_csv(price, path)
    back = W.read_csv_text(spark, path, price.columns)
    assert back.exceptAll(price).count() == 0 and price.exceptAll(back).count() == 0


def test_replace_keeps_schema_and_old_version_until_commit(spark, scratch):
    star = make_star(spark)
    fact = star.fact_prices_keyed()
    wh = W.Warehouse(spark, scratch)
    v1 = wh.replace("fact_prices", fact)
    v2 = wh.replace("fact_prices", fact.where(F.col("price_id") <= 3))
    assert wh.latest_version() == v2
    assert wh.read("fact_prices").count() == 3
    assert wh.read("fact_prices", v1).count() == 13
    assert dict(wh.read("fact_prices").dtypes)["price_per_kwh"] == "decimal(10,4)"


def test_append_keeps_earlier_rows(spark, small_dir, scratch):
    price = read_table(spark, small_dir, "price_feed")
    updates = read_table(spark, small_dir, "price_updates").select(*price.columns)
    path = os.path.join(scratch, "t")
    price.write.parquet(path)
    before = set(os.listdir(path))
    W.append_table(updates, path)
    assert before <= set(os.listdir(path))
    back = spark.read.parquet(path)
    assert back.exceptAll(price.unionByName(updates)).count() == 0
    assert back.count() == price.count() + updates.count()


def test_table_lifecycle(spark, scratch):
    star = make_star(spark)
    names = W.create_star_tables(spark, scratch, "lc_")
    assert len(names) == 8
    star.dim_state.write.insertInto("lc_dim_state")
    assert spark.table("lc_dim_state").count() == 7
    W.truncate_table(spark, "lc_dim_state")
    assert spark.table("lc_dim_state").count() == 0
    assert spark.table("lc_dim_state").columns == ["state_id", "state_short", "state_long"]
    W.recreate_table(spark, scratch, "dim_fuel", "lc_")
    assert spark.table("lc_dim_fuel").count() == 0


def test_sql_over_star(spark):
    star = make_star(spark)
    out = W.sql_over_star(spark, star.tables(keyed=False),
                          "SELECT s.state_short, count(*) AS n FROM fact_prices f "
                          "JOIN dim_state s USING (state_id) GROUP BY s.state_short")
    assert {r.state_short: r.n for r in out.collect()}["CA"] == 5


def test_number_rows_is_dense_and_ordered(spark):
    # many partitions, repeated keys and NULL keys
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 37).alias("k"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 5).alias("j"))
    out = number_rows(df, [F.col("k").asc_nulls_last(), F.col("j").asc_nulls_last()], "rid").collect()
    ids = sorted(r.rid for r in out)
    assert ids == list(range(1, 5001))
    ordered = sorted(out, key=lambda r: r.rid)
    keys = [(r.k, (r.j is None, r.j or 0)) for r in ordered]
    assert keys == sorted(keys)


def test_rank_within_matches_sql_rank(spark):
    from wattline.operators.keys import rank_within
    df = spark.range(0, 3000, numPartitions=5).select(
        (F.col("id") % 4).alias("g"),
        F.when(F.col("id") % 13 == 0, None).otherwise((F.col("id") * 7) % 50).alias("v"))
    for nulls_first in (True, False):
        got = {(r.id_, r.g, r.v, r.rank) for r in rank_within(
            df.withColumn("id_", F.monotonically_increasing_id()), ["g"], "v", True, nulls_first).collect()}
        order = F.col("v").desc_nulls_first() if nulls_first else F.col("v").desc_nulls_last()
        from pyspark.sql import Window
        want_df = df.withColumn("id_", F.monotonically_increasing_id()).withColumn(
            "rank", F.rank().over(Window.partitionBy("g").orderBy(order)))
        want = {(r.id_, r.g, r.v, r.rank) for r in want_df.collect()}
        assert got == want
    flat = {(r.v, r.rank) for r in rank_within(df, [], "v", True, True).collect()}
    assert (None, 1) in flat


def test_replacing_one_table_leaves_the_others_readable(spark, scratch):
    star = make_star(spark)
    wh = W.Warehouse(spark, scratch)
    wh.write_version({"dim_date": star.dim_date, "fact_prices": star.fact_prices_keyed()})
    wh.replace("dim_date", star.dim_date.limit(1))
    assert wh.read("dim_date").count() == 1 and wh.read("fact_prices").count() == 13
    with pytest.raises(ValueError, match="fact_prices is stored as"):
        wh.replace("fact_prices", star.dim_date)


@pytest.mark.parametrize("analysis", [
    A.avg_price_by_state, A.generation_by_fuel, A.price_by_state_sector, A.top_fuel_price_states, A.high_price_states,
    A.state_generation_mix, A.above_national_avg, A.generation_mix, A.peak_price_month, A.gas_vs_electricity,
    A.state_price_rank, A.price_yoy, A.running_generation, A.dominant_fuel])
def test_analyses_of_the_published_star(built_and_published, analysis):
    built, published = built_and_published
    rows = sorted(map(str, analysis(published).collect()))
    assert rows == sorted(map(str, analysis(built).collect()))


@pytest.fixture(scope="module")
def built_and_published(spark, tmp_path_factory):
    built = make_star(spark)
    warehouse = W.Warehouse(spark, str(tmp_path_factory.mktemp("published")))
    warehouse.write_version(built.tables())
    return built, Star.from_warehouse(warehouse)


def test_clean_files_appear_together_or_not_at_all(spark, scratch):
    files = W.Warehouse(spark, scratch)
    price = ["2020-01,CA,California,RES,residential,10,cents"]
    gen = ["2020-01,CA,California,1,utility,NG,natural gas,5,MWh"]
    gas = ["2020-01,SCA,Natural Gas,PEU,3"]
    assert all(r.written for r in J.clean_csv(make_star(spark, price, gen, gas), files).collect())
    folders = {name: files.folder(name) for name in ("gen_data", "price_data", "fuel_data")}
    assert len({os.path.dirname(f) for f in folders.values()}) == 1
    assert spark.read.option("header", True).csv(folders["price_data"]).count() == 1
    # An area that the price feed does not know leaves a label open, so the earlier files stay.
    unmapped = make_star(spark, price, [*gen, "2020-01,XX,Nowhere,1,utility,NG,natural gas,5,MWh"], gas)
    assert not any(r.written for r in J.clean_csv(unmapped, files).collect())
    assert {name: files.folder(name) for name in folders} == folders


def test_clean_files_are_packed(spark, scratch):
    files = W.Warehouse(spark, scratch)
    J.clean_csv(make_star(spark, ["2020-01,CA,California,RES,residential,10,cents"], ["2020-01,CA,California,1,utility,NG,natural gas,5,MWh"],
                          ["2020-01,SCA,Natural Gas,PEU,3"]), files)
    written = [name for name in os.listdir(files.folder("gen_data")) if name.startswith("part-")]
    assert written and all(name.endswith(".csv.gz") for name in written)


def test_numbered_facts_store_one_helper_column(spark, small_dir):
    numbered = Star.from_folder(spark, small_dir).fact_prices_keyed()
    stored = {c for f in numbered.inputFiles() for c in spark.read.parquet(f).columns}
    assert len(stored - set(numbered.columns)) == 1
