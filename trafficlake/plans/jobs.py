"""Jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder that holds the
tables (``<folder>/<name>.parquet``: ``access_lines``, ``traffic``,
``quick_rollup``, the dictionaries and ``run_log``) and returns the job's
result as a DataFrame.  ``access_lines`` holds raw log lines
(``numproxy, file_name, line_no, value``); the other tables are a loader
store.  Jobs that write (``stage_batch``, ``clear_staging``,
``initial_load``) use a fresh store under the session's checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlake import schemas
from trafficlake.operators import dimensions, incremental, logs, reports, rollups, rotation
from trafficlake.plans import loader
from trafficlake.sources.store import Store
from trafficlake.sources.workspace import new_folder


def tables(spark: SparkSession, folder: str) -> Store:
    """The tables of ``folder``, read with their declared schemas."""
    return Store(spark, folder)


def _lines(spark, folder) -> DataFrame:
    return spark.read.parquet(f"{folder}/access_lines.parquet").select(*schemas.columns(schemas.LINES))


def _traffic(spark, folder) -> DataFrame:
    return tables(spark, folder).read("traffic")


def _dims(spark, folder) -> dict:
    return tables(spark, folder).dictionaries()


def new_batch(spark, folder) -> DataFrame:
    """Accepted log lines at or after their proxy's stored watermark."""
    return incremental.filter_new_records(logs.parse_access_log(_lines(spark, folder)),
                                          _traffic(spark, folder))


def load_plan(spark, folder) -> loader.LoadPlan:
    """What loading all of ``access_lines`` into the store would do."""
    store = tables(spark, folder)
    return loader.plan_load(_lines(spark, folder), store.read("traffic"), store.dictionaries())


# --- raw lines -------------------------------------------------------------

def drop_blank_lines(spark, folder):
    return logs.drop_blank_lines(_lines(spark, folder))


def escape_quotes(spark, folder):
    return logs.escape_quotes_of_lines(_lines(spark, folder))


def split_fields(spark, folder):
    return logs.split_fields_of_lines(_lines(spark, folder))


def parse_access_log(spark, folder):
    return logs.parse_access_log(_lines(spark, folder))


def split_rejects(spark, folder):
    return logs.split_rejects(_lines(spark, folder))


def reject_report(spark, folder):
    return reports.reject_report(logs.split_rejects(_lines(spark, folder)))


def remove_rotation_copies(spark, folder):
    return rotation.remove_rotation_copies(_lines(spark, folder))


def user_site_hour_from_logs(spark, folder):
    return rollups.user_site_hour_from_logs(logs.parse_access_log(_lines(spark, folder)))


# --- the new batch -----------------------------------------------------------

def filter_new_records(spark, folder):
    return new_batch(spark, folder)


def late_rows_report(spark, folder):
    return incremental.late_rows_report(logs.parse_access_log(_lines(spark, folder)),
                                        _traffic(spark, folder))


def distinct_values(spark, folder):
    return dimensions.distinct_values(new_batch(spark, folder))


def _updated_dictionary(spark, folder, column):
    dim = _dims(spark, folder)[column]
    return dimensions.upsert_dim(new_batch(spark, folder), column, dim)[1]


def upsert_status_dim(spark, folder):
    return _updated_dictionary(spark, folder, "httpstatus")


def upsert_ip_dim(spark, folder):
    return _updated_dictionary(spark, folder, "ipaddress")


def upsert_login_dim(spark, folder):
    return _updated_dictionary(spark, folder, "login")


def assign_ids(spark, folder):
    dim = _dims(spark, folder)["login"]
    return dimensions.assign_ids(dimensions.new_names(new_batch(spark, folder), "login", dim), dim)


def batch_ip_lookup(spark, folder):
    return dimensions.batch_lookup(new_batch(spark, folder), "ipaddress", _dims(spark, folder)["ipaddress"])


def encode_traffic(spark, folder):
    return dimensions.encode_traffic(new_batch(spark, folder), _dims(spark, folder))


def replay_guard(spark, folder):
    batch = new_batch(spark, folder)
    earliest = batch.agg(F.min("date")).first()[0]
    encoded = dimensions.encode_traffic(batch, _dims(spark, folder))
    return incremental.replay_guard(encoded, _traffic(spark, folder), earliest)


def run_stats(spark, folder):
    return load_plan(spark, folder).run_stats()


def run_message(spark, folder):
    from trafficlake.functions import run_message as message
    stats = run_stats(spark, folder)
    return stats.select("numproxy", message(F.col("lines_read"), F.col("added")).alias("message"))


# --- stored facts and summaries -------------------------------------------------

def read_store_table(spark, folder):
    return _traffic(spark, folder)


def high_watermark(spark, folder):
    return incremental.high_watermark(_traffic(spark, folder))


def scope_proxy(spark, folder, proxy: int = 1):
    return incremental.scope_proxy(_traffic(spark, folder), proxy)


def last_rollup_day(spark, folder):
    return incremental.last_rollup_day(tables(spark, folder).read("quick_rollup"))


def filter_rollup_window(spark, folder):
    store = tables(spark, folder)
    return incremental.filter_rollup_window(store.read("traffic"), store.read("quick_rollup"))


def rollup_user_hour(spark, folder):
    return rollups.rollup_user_hour(_traffic(spark, folder))


def rollup_site(spark, folder):
    return rollups.rollup_site(_traffic(spark, folder))


def rollup_site_hour(spark, folder):
    return rollups.rollup_site_hour(_traffic(spark, folder))


def combine_rollups(spark, folder):
    return rollups.rollups_of(_traffic(spark, folder))


def decode_traffic(spark, folder):
    return dimensions.decode_traffic(_traffic(spark, folder), _dims(spark, folder))


def dictionary_audit(spark, folder):
    return dimensions.dictionary_audit(_traffic(spark, folder), _dims(spark, folder))


def rollup_reconcile(spark, folder):
    store = tables(spark, folder)
    return reports.rollup_reconcile(store.read("traffic"), store.read("quick_rollup"))


def login_daily_from_rollup(spark, folder):
    return reports.login_daily_from_rollup(tables(spark, folder).read("quick_rollup"))


def login_site_daily_from_rollup(spark, folder):
    return reports.login_site_daily_from_rollup(tables(spark, folder).read("quick_rollup"))


def site_daily_from_rollup(spark, folder):
    return reports.site_daily_from_rollup(tables(spark, folder).read("quick_rollup"))


def run_history(spark, folder):
    return reports.run_history(tables(spark, folder).read("run_log"))


def largest_transfers(spark, folder):
    return reports.largest_transfers(_traffic(spark, folder))


def crc_collision_audit(spark, folder):
    return reports.crc_collision_audit(_traffic(spark, folder))


def approx_distinct_users_per_site(spark, folder):
    return reports.approx_distinct_users_per_site(_traffic(spark, folder))


def approx_size_quantiles(spark, folder):
    return reports.approx_size_quantiles(_traffic(spark, folder))


def hourly_load_profile(spark, folder):
    return reports.hourly_load_profile(_traffic(spark, folder))


def status_summary(spark, folder):
    return reports.status_summary(_traffic(spark, folder), _dims(spark, folder)["httpstatus"])


def cache_hit_ratio(spark, folder):
    return reports.cache_hit_ratio(_traffic(spark, folder), _dims(spark, folder)["httpstatus"])


def denied_requests(spark, folder):
    dims = _dims(spark, folder)
    return reports.denied_requests(_traffic(spark, folder), dims["httpstatus"], dims["login"])


def mime_summary(spark, folder):
    return reports.mime_summary(_traffic(spark, folder))


def method_summary(spark, folder):
    return reports.method_summary(_traffic(spark, folder))


def login_ip_pairs(spark, folder):
    dims = _dims(spark, folder)
    return reports.login_ip_pairs(_traffic(spark, folder), dims["login"], dims["ipaddress"])


def site_first_seen(spark, folder):
    return reports.site_first_seen(_traffic(spark, folder))


def proxy_day_summary(spark, folder):
    return reports.proxy_day_summary(_traffic(spark, folder))


def anonymous_traffic(spark, folder):
    dims = _dims(spark, folder)
    return reports.anonymous_traffic(_traffic(spark, folder), dims["login"], dims["ipaddress"])


def user_daily_bytes(spark, folder):
    return reports.user_daily_bytes(_traffic(spark, folder), _dims(spark, folder)["login"])


def top_sites_daily(spark, folder):
    return reports.top_sites_daily(_traffic(spark, folder))


def top_users_daily(spark, folder):
    return reports.top_users_daily(_traffic(spark, folder), _dims(spark, folder)["login"])


def site_key(spark, folder):
    return reports.site_keys(_traffic(spark, folder))


def looks_like_hostname(spark, folder):
    return reports.hostname_test(_traffic(spark, folder))


def hour_bucket(spark, folder):
    return reports.hour_buckets(_traffic(spark, folder))


def day_floor(spark, folder):
    return reports.day_floors(_traffic(spark, folder))


def site_hash(spark, folder):
    return reports.site_hashes(_traffic(spark, folder))


# --- jobs that write to a fresh store ----------------------------------------------

def stage_batch(spark, folder, store_root: str | None = None):
    """Stage the new batch into an empty store and read staging back."""
    store = Store(spark, store_root or new_folder(spark, "staging-store"))
    store.append("staging", loader.new_records(
        loader.classify_batch(_lines(spark, folder), _traffic(spark, folder))))
    return store.read("staging")


def quarantine_rejects(spark, folder, store_root: str | None = None):
    """Write the unusable lines with their reason to the store's rejects
    table and read them back."""
    store = Store(spark, store_root or new_folder(spark, "rejects-store"))
    store.append("rejects", logs.quarantine_rows(logs.split_rejects(_lines(spark, folder))))
    return store.read("rejects").select(*schemas.columns(schemas.REJECTS))


def clear_staging(spark, folder, proxy: int = 1, store_root: str | None = None):
    """Stage the new batch, clear one proxy's staged rows, read staging back."""
    store = Store(spark, store_root or new_folder(spark, "staging-store"))
    stage_batch(spark, folder, store.root)
    loader.IncrementalLoader(spark, store).clear_staging([proxy])
    return store.read("staging")


def initial_load(spark, folder, store_root: str | None = None):
    """Load all of ``access_lines`` into an empty store; return the summaries
    with names in place of ids (null ids for the site grain)."""
    store = Store(spark, store_root or new_folder(spark, "initial-load"))
    loader.IncrementalLoader(spark, store).run(_lines(spark, folder))
    return decoded_rollups(store)


def decoded_rollups(store: Store) -> DataFrame:
    """The stored summaries with logged names for the user-hour grain and
    nulls for the site grain."""
    rollup = store.read("quick_rollup")
    user_hour = dimensions.decode(rollup.where(F.col("par") == 1), store.dictionaries())
    site = rollup.where(F.col("par") == 2).select(
        *[F.lit(None).cast("string").alias(c) if c in ("login", "ipaddress", "httpstatus") else F.col(c)
          for c in rollup.columns])
    cols = ["numproxy", "par", "date", "site", "login", "ipaddress", "httpstatus", "sizeinbytes"]
    return user_hour.select(*cols).unionByName(site.select(*cols))


def rejects_trend(spark, folder):
    return reports.rejects_trend(spark.read.parquet(f"{folder}/rejects.parquet"))


def user_sessions(spark, folder):
    return reports.user_sessions(_traffic(spark, folder), _dims(spark, folder)["login"])


def regular_contacts(spark, folder):
    return reports.regular_contacts(_traffic(spark, folder), _dims(spark, folder)["ipaddress"])


def quota_overruns(spark, folder):
    return reports.quota_overruns(_traffic(spark, folder), _dims(spark, folder)["login"])
