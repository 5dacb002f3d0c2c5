"""Jobs: each takes a session and the folder holding the input tables.

Every function reads the tables it needs below ``source_dir`` and returns
the result DataFrame (lazy unless the job must write).  Jobs that write
(lake, marts, streams) put their output below the session's checkpoint
folder and return what they wrote, read back.

``as_of`` defaults to the feed's own clock: the latest receive time in the
order feed, cut to the second.  Pass a value to pin it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .functions.times import received_second, utc_wall_clock
from .operators import (audits, baskets, clicks, dimensions, fraud, journeys, order_items, orders, payloads, quality, rfm, sales,
                        serving, staging)
from .operators.currency import convert_order_currency as _convert
from .sources import extracts, topics
from .sources.tables import INPUT_TABLES, read_table


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def feed_clock(feed: DataFrame) -> Column:
    """The latest receive time of the feed, cut to the second (a scalar subquery)."""
    return feed.select(F.max(received_second("received_at"))).scalar()


def _as_of(spark, source_dir, as_of):
    return as_of if as_of is not None else feed_clock(_t(spark, source_dir, "order_feed"))


def _current(spark, source_dir) -> DataFrame:
    return orders.current_orders(_t(spark, source_dir, "order_feed"))


def _stored_orders(spark, source_dir) -> DataFrame:
    """The keyed orders, written once for jobs that read them several times."""
    from .session import work_dir
    path = f"{work_dir(spark, 'keyed_orders')}/orders"
    _current(spark, source_dir).write.parquet(path)
    return spark.read.parquet(path)


def _customers(spark, source_dir) -> DataFrame:
    return extracts.current_customers(_t(spark, source_dir, "customer_records"))


def _products(spark, source_dir) -> DataFrame:
    return extracts.current_products(_t(spark, source_dir, "product_catalog"))


def _staged(spark, source_dir) -> DataFrame:
    return staging.stg_orders(_current(spark, source_dir))


def _landed_clicks(spark, source_dir) -> DataFrame:
    return clicks.land_click_events(_t(spark, source_dir, "click_feed"))


# --- order landing -----------------------------------------------------------

def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed order table: last arrival per order id, nineteen columns with defaults."""
    return _current(spark, source_dir)


def landed_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lake rows of every accepted message (not written)."""
    return orders.landed_orders(_t(spark, source_dir, "order_feed"))


def order_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order messages that cannot be landed, with the reason."""
    return orders.order_rejects(_t(spark, source_dir, "order_feed"))


# --- API extracts ------------------------------------------------------------

def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _customers(spark, source_dir)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.customer_history(_t(spark, source_dir, "customer_records"))


def current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _products(spark, source_dir)


def exchange_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.exchange_rate_history(_t(spark, source_dir, "exchange_rate_snapshots"))


# --- staging and dimensions ----------------------------------------------------

def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir)


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_customers(_customers(spark, source_dir))


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_products(_products(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_products(stg_products(spark, source_dir))


def customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.customer_lifetime(_staged(spark, source_dir))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_customers(stg_customers(spark, source_dir), customer_lifetime(spark, source_dir))


def catalog_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.catalog_listing(_products(spark, source_dir))


def customer_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.customer_preview(_customers(spark, source_dir))


# --- sales -----------------------------------------------------------------------

def gold_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.gold_daily_sales(_current(spark, source_dir))


def gold_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.gold_category_sales(_current(spark, source_dir))


def gold_customer_rfm(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return rfm.gold_customer_rfm(_stored_orders(spark, source_dir), _as_of(spark, source_dir, as_of))


def lake_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.lake_daily_sales(landed_order_rows(spark, source_dir))


def lake_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.lake_category_sales(landed_order_rows(spark, source_dir))


def lake_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.lake_customer_rfm(orders.lake_orders_typed(landed_order_rows(spark, source_dir)))


def lake_vs_current_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.lake_vs_current_revenue(landed_order_rows(spark, source_dir), _current(spark, source_dir))


def hourly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.hourly_sales(_current(spark, source_dir))


def fct_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.fct_daily_sales(_staged(spark, source_dir))


def customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.customer_recency(_stored_orders(spark, source_dir))


def fct_customer_rfm(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return rfm.fct_customer_rfm(staging.stg_orders(_stored_orders(spark, source_dir)), _as_of(spark, source_dir, as_of))


# --- fraud -----------------------------------------------------------------------

def velocity_bursts(spark: SparkSession, source_dir: str, window_minutes: int = 60) -> DataFrame:
    return fraud.velocity_bursts(_current(spark, source_dir), window_minutes)


def fct_fraud_monitoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.fct_fraud_monitoring(_staged(spark, source_dir))


def high_value_alerts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return fraud.high_value_alerts(_current(spark, source_dir), _as_of(spark, source_dir, as_of))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.repeat_customers(_current(spark, source_dir))


def velocity_alerts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return fraud.velocity_alerts(_stored_orders(spark, source_dir), _as_of(spark, source_dir, as_of))


def fraud_alerts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Upsert the alerts of the current orders into an alert table; returns the table."""
    from .plans.refresh import run_fraud_detection
    from .session import work_dir
    return run_fraud_detection(spark, _stored_orders(spark, source_dir), f"{work_dir(spark, 'fraud')}/fraud_alerts",
                               _as_of(spark, source_dir, as_of))


def alert_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return fraud.alert_summary(fraud_alerts(spark, source_dir, as_of))


def latest_alerts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return serving.latest_alerts(fraud_alerts(spark, source_dir, as_of))


def cross_border_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.cross_border_risk(_current(spark, source_dir), _landed_clicks(spark, source_dir))


# --- serving -----------------------------------------------------------------------

def order_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.order_kpis(_current(spark, source_dir), _customers(spark, source_dir))


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.daily_revenue_trend(_current(spark, source_dir))


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.top_countries(_current(spark, source_dir))


def latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.latest_orders(_current(spark, source_dir))


def category_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.category_ranking(gold_category_sales(spark, source_dir))


def rfm_segment_counts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return serving.rfm_segment_counts(gold_customer_rfm(spark, source_dir, as_of))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = quality_tables(spark, source_dir)
    return serving.table_row_counts(tables["raw_orders"], tables["dim_customers"], dim_products(spark, source_dir),
                                    tables["fct_daily_sales"])


# --- quality and audits ----------------------------------------------------------

def quality_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    keyed = _stored_orders(spark, source_dir)
    staged = staging.stg_orders(keyed)
    customers = dimensions.dim_customers(stg_customers(spark, source_dir), dimensions.customer_lifetime(staged))
    return {"raw_orders": keyed, "stg_orders": staged, "dim_customers": customers,
            "fct_daily_sales": sales.fct_daily_sales(staged)}


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_report(quality_tables(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null({n: _t(spark, source_dir, n) for n in INPUT_TABLES})


def check_unique(spark: SparkSession, source_dir: str, table: str = "order_feed",
                 column: str = "order_id") -> DataFrame:
    return quality.check_unique(_t(spark, source_dir, table), column)


def check_positive(spark: SparkSession, source_dir: str, table: str | None = None, column: str = "total_amount",
                   key: str = "order_id") -> DataFrame:
    """Rows of an input table, or by default of the keyed orders, whose ``column`` is not positive."""
    rows = _current(spark, source_dir) if table is None else _t(spark, source_dir, table)
    return quality.check_positive(rows, column, key)


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = quality_tables(spark, source_dir)
    return quality.check_not_empty({
        "raw_orders": tables["raw_orders"],
        "lake_orders": landed_order_rows(spark, source_dir),
        "customers": _customers(spark, source_dir),
        "products": _products(spark, source_dir),
        "dim_customers": tables["dim_customers"],
        "fct_daily_sales": tables["fct_daily_sales"],
        "fct_customer_rfm": rfm.fct_customer_rfm(tables["stg_orders"], F.lit(None)),
    })


def duplicate_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_order_report(_t(spark, source_dir, "order_feed"))


def late_arrival_report(spark: SparkSession, source_dir: str, lag_seconds: int = 3600) -> DataFrame:
    return audits.late_arrival_report(_t(spark, source_dir, "order_feed"), lag_seconds)


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.order_total_reconciliation(_current(spark, source_dir))


def orphan_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_order_customers(_current(spark, source_dir), _customers(spark, source_dir))


# --- baskets and clicks ----------------------------------------------------------

def _keyed_with_items(spark, source_dir) -> DataFrame:
    return orders.keyed_orders(_t(spark, source_dir, "order_feed"), keep=("items",))


def assemble_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.assemble_baskets(_keyed_with_items(spark, source_dir))


def price_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.price_orders(_keyed_with_items(spark, source_dir))


def land_click_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _landed_clicks(spark, source_dir)


def enrich_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return clicks.enrich_clicks(_t(spark, source_dir, "click_feed"), _products(spark, source_dir))


def click_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return clicks.click_daily_activity(_landed_clicks(spark, source_dir))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return clicks.session_summary(_landed_clicks(spark, source_dir))


def _orders_with_items(spark, source_dir) -> DataFrame:
    return orders.keyed_orders(_t(spark, source_dir, "order_feed"), keep=("items",))


def attribute_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.attribute_orders(_stored_orders(spark, source_dir), _landed_clicks(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.cohort_retention(_current(spark, source_dir))


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.conversion_funnel(_orders_with_items(spark, source_dir), _landed_clicks(spark, source_dir),
                                      _products(spark, source_dir))


def abandoned_carts(spark: SparkSession, source_dir: str, window_hours: int = 24) -> DataFrame:
    return journeys.abandoned_carts(_orders_with_items(spark, source_dir), _landed_clicks(spark, source_dir), window_hours)


# --- buffer feed and topics -------------------------------------------------------

def buffer_file_time(file_name: Column | str = "file_name") -> Column:
    """The write time stamped in a buffer file name ``buffer_<yyyyMMdd_HHmmss>_...``."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    stamp = F.regexp_extract(col, r"buffer_(\d{8}_\d{6})", 1)
    return utc_wall_clock(F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX")))


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _order_items(spark, source_dir).drop("created_at")


def _order_items(spark, source_dir) -> DataFrame:
    return order_items.order_items(_orders_with_items(spark, source_dir))


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_items.product_profitability(_order_items(spark, source_dir), _t(spark, source_dir, "product_catalog"))


def score_fraud_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    from .operators.fraud_risk import score_fraud_risk as run
    return run(_stored_orders(spark, source_dir))


def recommend_products(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    """Ten products for every customer, learned from all but the last ``days`` days."""
    from .operators.recommendations import recommend_products as run
    bought = orders.keyed_orders(_t(spark, source_dir, "order_feed"), keep=("items",))
    cutoff = _current(spark, source_dir).select(F.max("created_at") - F.make_dt_interval(F.lit(days))).scalar()
    bought = bought.filter(F.col("created_at") < cutoff).select("customer_id", F.explode("items.product_id").alias("product_id"))
    seen = clicks.first_deliveries(_landed_clicks(spark, source_dir)).filter(F.col("event_time") < cutoff)
    return run(bought, seen, extracts.current_products(_t(spark, source_dir, "product_catalog")))


def route_envelopes(spark: SparkSession, source_dir: str, envelope_type: str = "order") -> DataFrame:
    return payloads.route_envelopes(_t(spark, source_dir, "envelope_lines"), envelope_type)


def flatten_order_payloads(spark: SparkSession, source_dir: str, ingest_time=None) -> DataFrame:
    """Typed buffered orders; without ``ingest_time`` a missing created_at takes the file's stamp.

    Rejected payloads are kept with their reason in a quarantine beside the result.
    """
    from .session import work_dir
    root = work_dir(spark, "order_payloads")
    routed = route_envelopes(spark, source_dir)
    payloads.store_order_payloads(routed, buffer_file_time() if ingest_time is None else ingest_time,
                                  f"{root}/orders", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/orders")


def publish_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return topics.publish_order_events(_current(spark, source_dir), _t(spark, source_dir, "click_feed"))


def convert_order_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _convert(_current(spark, source_dir),
                    extracts.exchange_rate_history(_t(spark, source_dir, "exchange_rate_snapshots")))


# --- jobs that write -------------------------------------------------------------
# Each run writes below a fresh folder of the session's checkpoint root.

def _feed_stream(spark, source_dir, name="order_feed"):
    from .streaming.orders import read_order_feed_stream
    return read_order_feed_stream(spark, source_dir, f"{name}.parquet")


def landed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the accepted messages to a fresh raw lake and read it back from its root."""
    from .session import work_dir
    from .sources.lake import read_lake_orders, write_lake_orders
    lake_root = f"{work_dir(spark, 'landed_orders')}/raw/orders"
    write_lake_orders(landed_order_rows(spark, source_dir), lake_root)
    return read_lake_orders(spark, lake_root)


def compact_order_lake(spark: SparkSession, source_dir: str, target_bytes: int | None = None) -> DataFrame:
    """Land the orders of each topic partition as a batch of its own, then merge the small files this leaves."""
    from .session import work_dir
    from .sources.lake import TARGET_BYTES, compact_lake, write_lake_orders
    lake_root = f"{work_dir(spark, 'compact_order_lake')}/raw/orders"
    feed = _t(spark, source_dir, "order_feed")
    for (partition,) in feed.select("feed_partition").distinct().collect():
        write_lake_orders(orders.landed_orders(feed.filter(F.col("feed_partition") == partition)), lake_root, partition)
    return compact_lake(spark, lake_root, target_bytes or TARGET_BYTES)


def reconcile_order_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that only the topic or only the buffer files hold, or that differ between them."""
    return audits.reconcile_orders(_stored_orders(spark, source_dir), ingest_event_buffer(spark, source_dir))


def stream_orders_to_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order feed into a lake and keyed table; returns the keyed table."""
    from .session import work_dir
    from .streaming.orders import OrderStreamPaths, keyed_orders
    from .streaming.orders import stream_orders_to_lake as run
    paths = OrderStreamPaths(work_dir(spark, "stream_orders_to_lake"))
    run(spark, _feed_stream(spark, source_dir), paths)
    return keyed_orders(spark, paths)


def stream_fraud_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order feed, scoring each batch; returns the final alert table."""
    from .session import work_dir
    from .streaming.orders import OrderStreamPaths, stream_alerts
    from .streaming.orders import stream_orders_to_lake as run
    paths = OrderStreamPaths(work_dir(spark, "stream_fraud_alerts"))
    run(spark, _feed_stream(spark, source_dir), paths, score_fraud=True)
    return stream_alerts(spark, paths)


def stream_fraud_alerts_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts that the stream raised and keeps, though corrections that came later took away their reason.

    The stream reads the order feed first and the corrections then, with one checkpoint.
    """
    from .session import work_dir
    from .streaming.orders import OrderStreamPaths, keyed_orders, stream_alerts
    from .streaming.orders import stream_orders_to_lake as run
    paths = OrderStreamPaths(work_dir(spark, "stream_fraud_alerts_corrections"))
    for names in ("order_feed", "{order_feed,order_corrections}"):
        run(spark, _feed_stream(spark, source_dir, names), paths, score_fraud=True)
    return fraud.outdated_alerts(stream_alerts(spark, paths), keyed_orders(spark, paths))


def ingest_event_buffer(spark: SparkSession, source_dir: str, ingest_time=None) -> DataFrame:
    """Consume the buffer lines as a stream; returns the keyed order table."""
    from .session import work_dir
    from .streaming.buffer import ingest_event_buffer as run
    from .streaming.buffer import read_envelope_table_stream
    from .streaming.orders import OrderStreamPaths
    paths = OrderStreamPaths(work_dir(spark, "ingest_event_buffer"))
    lines = read_envelope_table_stream(spark, source_dir, "envelope_lines.parquet")
    handler = run(spark, lines, paths, buffer_file_time() if ingest_time is None else ingest_time)
    return handler.current_orders()


def land_click_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the click feed as a stream into a click lake; returns the lake."""
    from .session import work_dir
    from .streaming.clicks import read_click_feed_stream, read_click_lake, stream_click_lake
    root = work_dir(spark, "land_click_events")
    stream_click_lake(spark, read_click_feed_stream(spark, source_dir, "click_feed.parquet"),
                      f"{root}/lake/clicks", f"{root}/checkpoints/clicks")
    return read_click_lake(spark, f"{root}/lake/clicks")


def windowed_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly event-time order counts from the order stream, however late an order arrives."""
    from .session import work_dir
    from .streaming.windows import run_windowed_counts
    root = work_dir(spark, "windowed_order_counts")
    return run_windowed_counts(spark, _feed_stream(spark, source_dir), f"{root}/counts", f"{root}/checkpoint")


def load_api_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    from .plans.api_load import WarehousePaths
    from .plans.api_load import load_api_extracts as run
    from .session import work_dir
    return run(spark, _t(spark, source_dir, "customer_records"), _t(spark, source_dir, "product_catalog"),
               _t(spark, source_dir, "exchange_rate_snapshots"), WarehousePaths(work_dir(spark, "api_load")))


def incremental_customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two cursor runs over the customer extracts (up to the middle load, then the rest).

    Returns the stored customer table after both runs.
    """
    from .plans.api_load import WarehousePaths, stored_customers
    from .plans.api_load import incremental_customer_load as run
    from .session import work_dir
    records = _t(spark, source_dir, "customer_records")
    paths = WarehousePaths(work_dir(spark, "incremental_customer_load"))
    loads = records.select("load_id", "extracted_at").distinct()
    middle = loads.filter(F.col("load_id") <= loads.select(F.ceil(F.avg("load_id"))).scalar()) \
                  .select(F.max("extracted_at")).first()[0]
    run(spark, records, paths, until=middle)
    run(spark, records, paths)
    return stored_customers(spark, paths)


def run_gold_batch(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    from .plans.gold_batch import run_gold_batch as run
    from .session import work_dir
    root = work_dir(spark, "gold_batch")
    return run(spark, _current(spark, source_dir), f"{root}/gold", f"{root}/exports",
               _as_of(spark, source_dir, as_of))


def run_lake_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    from .plans.gold_batch import run_lake_metrics as run
    from .session import work_dir
    from .sources.lake import write_lake_orders
    root = work_dir(spark, "lake_metrics")
    write_lake_orders(landed_order_rows(spark, source_dir), f"{root}/raw/orders")
    return run(spark, f"{root}/raw/orders", f"{root}/exports")


def build_marts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    from .plans.marts import build_marts as run
    from .session import work_dir
    root = work_dir(spark, "marts")
    for name, df in (("raw_orders", _current(spark, source_dir)), ("customers", _customers(spark, source_dir)),
                     ("products", _products(spark, source_dir))):
        df.write.mode("overwrite").parquet(f"{root}/sources/{name}")
    counts, report = run(spark, f"{root}/sources/raw_orders", f"{root}/sources/customers", f"{root}/sources/products",
                         f"{root}/analytics.db", _as_of(spark, source_dir, as_of))
    report.write.parquet(f"{root}/quality_report")
    return counts


def end_to_end_refresh(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    from .plans.refresh import end_to_end_refresh as run
    from .session import work_dir
    counts, _ = run(spark, _t(spark, source_dir, "customer_records"), _t(spark, source_dir, "product_catalog"),
                    _t(spark, source_dir, "exchange_rate_snapshots"), _feed_stream(spark, source_dir),
                    work_dir(spark, "end_to_end_refresh"), _as_of(spark, source_dir, as_of))
    return counts


def write_event_buffer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write current orders and clicks as a JSONL envelope feed; returns the written lines."""
    from .session import work_dir
    from .sources.buffer import envelope_lines
    from .sources.buffer import write_event_buffer as write
    folder = f"{work_dir(spark, 'event_buffer')}/buffer"
    write(spark, envelope_lines(_current(spark, source_dir), _t(spark, source_dir, "click_feed")), folder)
    return spark.read.option("pathGlobFilter", "*.jsonl").text(folder).select(F.col("value").alias("line"))


def publish_warehouse(spark: SparkSession, source_dir: str, url: str | None = None) -> DataFrame:
    """Copy the gold and mart-level tables to a JDBC warehouse; returns the rows each now holds.

    Without ``url`` a local session writes to an in-memory Derby database of
    its own process, which executors on other machines could not see.
    """
    import uuid
    from .sources.warehouse import publish_jdbc
    if url is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("outside local mode, publish_warehouse needs the url of a database that all executors reach")
    url = url or f"jdbc:derby:memory:shoplake_{uuid.uuid4().hex};create=true"
    tables = {"gold_daily_sales": gold_daily_sales(spark, source_dir),
              "gold_category_sales": gold_category_sales(spark, source_dir),
              "dim_products": dim_products(spark, source_dir)}
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if url.startswith("jdbc:derby") else {}
    publish_jdbc(tables, url, props)
    return serving.row_counts({name: spark.read.jdbc(url, name, properties=props) for name in tables})
