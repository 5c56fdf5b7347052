"""Laws of the jobs without a SQL statement of their result, checked on the sf0.01 feeds."""


from pyspark.sql import functions as F

from vaultspark import retail
from vaultspark.plans import analytics, bronze, gold, layout, quality, silver
from vaultspark.sources import feeds


def test_every_key_has_a_current_version_and_ordered_intervals(spark, sf001):
    dated = silver.sat_end_dating(spark, sf001)
    assert dated.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).where("c = 0").count() == 0
    assert dated.where("end_date IS NOT NULL AND end_date <= effective_date").count() == 0


def test_measured_revenue_reconciles_across_link_and_facts(spark, sf001):
    total = analytics.sales_totals_measured(spark, sf001).first().total_revenue
    link = silver.link_measures(spark, sf001).agg(F.sum("total_price")).first()[0]
    fact = (gold.fact_sales_measured(spark, sf001).select("order_id", "product_id", "line_total").distinct()
            .agg(F.sum("line_total")).first()[0])
    assert total == link == fact


def test_bronze_lineage_keeps_every_row_unchanged(spark, sf001):
    items = feeds.order_items(spark, sf001)
    out = bronze.bronze_lineage(spark, sf001)
    assert out.select(*items.columns).exceptAll(items).count() == 0
    assert items.exceptAll(out.select(*items.columns)).count() == 0
    assert out.select("ingestion_timestamp", "load_id", "source_system").distinct().count() == 1


def test_csv_export_round_trip(spark, sf001):
    orders = feeds.orders(spark, sf001)
    back = layout.csv_export(spark, sf001)
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_partitioned_write_filters_to_one_date(spark, sf001):
    out = layout.partitioned_write(spark, sf001)
    day = out.select("load_date").first().load_date
    expected = feeds.order_items(spark, sf001).where(F.to_date("extract_ts") == F.lit(day)).count()
    assert out.where(F.col("load_date") == F.lit(day)).count() == expected
    assert out.count() == feeds.order_items(spark, sf001).count()


def test_zorder_keeps_rows(spark, sf001):
    orders = feeds.orders(spark, sf001)
    out = layout.zorder_table(spark, sf001, n_files=8)
    assert out.exceptAll(orders).count() == 0 and orders.exceptAll(out).count() == 0
    files = {r[0] for r in out.select(F.input_file_name()).distinct().collect()}
    assert len(files) <= 8


def test_approximate_distinct_within_five_percent(spark, sf001):
    exact = {"customers": feeds.customers(spark, sf001).select("customer_id").distinct().where("customer_id IS NOT NULL").count(),
             "order_items": feeds.order_items(spark, sf001).select("order_item_id").distinct().count()}
    got = {r.table_name: r.approx_distinct for r in quality.approx_distinct_keys(spark, sf001).collect()}
    for table, n in exact.items():
        assert abs(got[table] - n) <= 0.05 * n


def test_top_products_exact_threshold(spark, sf001):
    items = feeds.order_items(spark, sf001)
    n = items.count()
    counts = {r.product_id: r["count"] for r in items.where("product_id IS NOT NULL").groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_lines for r in quality.approx_top_products(spark, sf001).collect()}
    assert all(c >= 0.009 * n for p, c in counts.items() if p in got)
    assert all(p in got for p, c in counts.items() if c >= 0.01 * n)
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_amount_quantiles_within_rank_error(spark, sf001):
    amounts = sorted(r[0] for r in feeds.orders(spark, sf001).where("total_amount IS NOT NULL")
                     .select("total_amount").collect())
    n = len(amounts)
    for r in quality.approx_amount_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, a in enumerate(amounts) if a == r.amount]
        assert ranks and ranks[0] <= (r.p + 0.01) * n and ranks[-1] >= (r.p - 0.01) * n


def test_vault_build_counts_match_the_snapshot_definitions(spark, sf001):
    counts = {r.table_name: r.row_count for r in silver.silver_vault_build(spark, sf001).collect()}
    assert counts["sat_order_details"] == feeds.orders(spark, sf001).count()
    assert counts["link_order_product"] == feeds.order_items(spark, sf001).select("order_id", "product_id").distinct().count()
    assert counts["hub_customer"] == feeds.customers(spark, sf001).select("customer_id").distinct().count()
    assert set(counts) == {h.name for h in retail.HUBS} | {k.name for k in retail.LINKS} | {s.name for s in retail.SATELLITES}


def test_end_to_end_through_written_layers_equals_the_direct_answer(spark, sf001):
    direct = sorted(analytics.sales_by_category(spark, sf001).collect(), key=repr)
    layered = sorted(gold.warehouse_end_to_end(spark, sf001).collect(), key=repr)
    assert layered == direct


def test_star_build_counts_equal_the_standalone_jobs(spark, sf001):
    counts = {r.table_name: r.row_count for r in gold.gold_star_build(spark, sf001).collect()}
    standalone = {name: getattr(gold, name)(spark, sf001).count() for name in counts}
    assert counts == standalone
