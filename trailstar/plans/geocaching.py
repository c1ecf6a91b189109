"""The geocaching warehouse load: dimensions, weather, the fact and its rejects.

``GeocachingLoad`` writes each table to a ``TableStore`` in dependency order.  Every table is a new
snapshot that becomes current only after it is fully written, and a load that stopped resumes
from the first table of its run that did not commit.  Reports read the stored tables.

A load makes everything from the raw tables, or goes on from a finished run.  Then only new logs and
responses are read into the warehouse, and only facts whose hunter, treasure or hour of weather has
changed since are looked up again; all others are carried over.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstar.operators import history
from trailstar.operators.keys import assign_lasting_keys
from trailstar.operators.scd2 import SCD_COLUMNS
from trailstar.plans import calendar, facts, treasures, users, weather
from trailstar.sources.tables import RawTables
from trailstar.store import TableStore
from trailstar.warehouse import close_run, finished_run, input_state, open_run, warehouse

# Default run date of the nightly load; the load time of its fact rows is its midnight.
DEFAULT_RUN_DATE = _dt.date(2026, 1, 1)

DIM_USER_COLUMNS = ["user_sk", "user_id", *users.USER_VALUES, *SCD_COLUMNS]


@dataclass
class GeocachingStar:
    dim_day: DataFrame
    dim_treasure_type: DataFrame
    dim_rain: DataFrame
    treasure_type_summary: DataFrame
    treasure_profile: DataFrame
    dim_user: DataFrame
    weather_history: DataFrame
    fact: DataFrame
    rejects: DataFrame
    logs: DataFrame
    resolved: DataFrame
    find_totals: DataFrame | None = None
    run_id: str = ""


class StoredStar:
    """The tables of a finished run, with the fields of GeocachingStar; each is opened when it is used."""

    TABLES = {"dim_user": "dim_user_history", "fact": "fact_treasure_found", "rejects": "fact_rejects",
              "logs": "treasure_log_clean", "resolved": "fact_resolved"}

    def __init__(self, store: TableStore, run_id: str):
        self.store, self.run_id = store, run_id

    def __getattr__(self, name: str) -> DataFrame:
        if name not in GeocachingStar.__dataclass_fields__:
            raise AttributeError(name)
        table = self.__dict__[name] = self.store.read_version(self.TABLES.get(name, name), self.run_id)
        return table


class GeocachingLoad:
    """Loads the geocaching star from raw tables into ``store``.

    ``previous`` names a finished run in ``store`` to go on from.  Raw logs and weather responses that
    it has seen must still be there, unchanged; rows of the other raw tables may have changed.
    """

    def __init__(self, spark: SparkSession, raw: RawTables, store: TableStore,
                 run_id: str = "run", load_ts: _dt.datetime | None = None, previous: str | None = None):
        self.spark = spark
        self.raw = raw
        self.store = store
        self.run_id = run_id
        self.load_ts = load_ts or _dt.datetime.combine(DEFAULT_RUN_DATE, _dt.time())
        self.previous = previous

    def _write(self, name: str, build, partition_by: list[str] | None = None) -> None:
        if self.store.entry(name, self.run_id) is None:
            self.store.write_snapshot(name, build(), self.run_id, partition_by)

    def _step(self, name: str, build) -> DataFrame:
        self._write(name, build)
        return self._stored(name, self.run_id)

    def _stored(self, name: str, run_id: str) -> DataFrame:
        return self.store.read_version(name, run_id)

    def _before(self, name: str) -> DataFrame:
        return self._stored(name, self.previous)

    def _logs(self) -> tuple[DataFrame, DataFrame]:
        """All distinct logs, and those that the previous run had not seen."""
        raw = self.raw.treasure_log
        days = self._step("log_days", lambda: users.logs_per_day(raw))
        if self.previous is None:
            logs = self._step("treasure_log_clean", lambda: users.distinct_logs(raw))
            return logs, logs
        if self.store.entry("log_days", self.previous) is not None:
            raw = users.logs_of_changed_days(raw, self._before("log_days"), days)
        new = self._step("treasure_log_new", lambda: users.distinct_logs(
            raw.join(self._before("treasure_log_clean").select("id"), "id", "left_anti")))
        if self.store.entry("treasure_log_clean", self.run_id) is None:
            self.store.extend_snapshot("treasure_log_clean", self.previous, self.run_id, new)
        return self._stored("treasure_log_clean", self.run_id), new

    def _weather(self) -> DataFrame:
        responses = self.raw.weather_responses
        if self.previous is None:
            return weather.weather_history(responses)
        # Every response has left a row, so the stored rows tell which are known.
        known = self._before("weather_history")
        new = responses.join(known.select("request_id").distinct(), "request_id", "left_anti")
        return known.unionByName(weather.weather_history(new))

    def user_versions(self, logs: DataFrame, dates: list[_dt.date]) -> DataFrame:
        """All user versions with the keys that they have for good."""
        raw = self.raw
        profiles = users.profiles(raw.hunters, raw.cities, raw.countries, raw.treasures, logs,
                                  dates=dates, strict=True, logs_are_distinct=True)
        versions = users.user_versions(profiles, dates).checkpoint(eager=True)
        return assign_lasting_keys(self.store, "user_keys", versions, ["user_id", "scd_version"],
                                   "user_sk")

    def extract_dates(self) -> list[_dt.date]:
        # Without an extract there is no user; a date that no row has stands for that.
        return users.extract_dates(self.raw.hunters) or [_dt.date.max]

    def _resolve(self, new_logs, dim_day, dim_user, attributes, hourly) -> tuple[DataFrame, DataFrame]:
        """Looked-up found logs, and the totals that follow from them."""
        def look_up(logs: DataFrame) -> DataFrame:
            return facts.resolve_found_logs(logs, dim_user, attributes, dim_day, hourly, self.load_ts,
                                            logs_are_distinct=True)

        if self.previous is None:
            resolved = self._step("fact_resolved", lambda: look_up(new_logs))
            return resolved, self._step("find_totals", lambda: facts.find_totals(resolved))
        stored = self._before("fact_resolved")

        @cache
        def parted() -> tuple[DataFrame, DataFrame]:
            """Stored logs to look up again, and those to carry over."""
            first = lambda days: days.agg(F.min("date")).first()[0]
            if first(dim_day) != first(self._before("dim_day")):
                return stored, stored.limit(0)  # an earlier first day gives every day another key
            versions = ["user_id", "user_sk", "scd_start", "scd_end", "scd_version"]
            hours = weather.rain_by_city_hour
            changed = [
                facts.changed_values(self._before("dim_user_history"), dim_user, versions, ["user_id"]),
                facts.changed_values(self._before("treasure_attributes"), attributes,
                                     attributes.columns, ["treasure_id"]),
                facts.changed_values(hours(self._before("weather_history")), hours(hourly),
                                     ["city_key", "hour_ts", "rain_id"], ["city_key", "hour_ts"])]
            return facts.outdated(stored, *[c.checkpoint(eager=True) for c in changed])

        def carried() -> DataFrame:
            treasure_ids = self._before("treasure_attributes").select("treasure_id")
            if treasure_ids.count() == treasure_ids.distinct().count():
                return parted()[1]
            # Logs of a repeated treasure have several rows, which go together.
            return stored.join(went.select("log_id"), "log_id", "left_anti")

        went = self._step("fact_outdated", lambda: parted()[0])
        again = facts.as_logs(went)
        came = self._step("fact_renewed", lambda: look_up(
            again.unionByName(new_logs.select(*again.columns))))
        resolved = self._step("fact_resolved", lambda: carried().unionByName(came))
        return resolved, self._step("find_totals", lambda: facts.find_totals(
            came, went, self._before("find_totals")))

    def run(self) -> GeocachingStar:
        raw, spark = self.raw, self.spark
        logs, new_logs = self._logs()
        dim_day = self._step("dim_day", lambda: calendar.dim_day(logs))
        dim_type = self._step("dim_treasure_type", lambda: treasures.dim_treasure_type(spark))
        dim_rain = self._step("dim_rain", lambda: treasures.dim_rain(spark))
        summary = self._step("treasure_type_summary",
                             lambda: treasures.treasure_type_summary(dim_type))
        profile = self._step("treasure_profile", lambda: treasures.treasure_profile(
            raw.treasures, raw.treasure_stages, raw.stages))
        dates = self.extract_dates()
        versions = self._step("user_versions", lambda: self.user_versions(logs, dates))
        dim_user = self._step("dim_user_history",
                              lambda: history.current(versions).select(*DIM_USER_COLUMNS))
        self._write("dim_user_by_extract", lambda: history.by_extract(versions, dates)
                    .select("extract_date", *DIM_USER_COLUMNS), ["extract_date"])
        hourly = self._step("weather_history", self._weather)
        attributes = self._step("treasure_attributes", lambda: facts.treasure_attributes(
            raw.treasures, profile, raw.cities))
        resolved, totals = self._resolve(new_logs, dim_day, dim_user, attributes, hourly)
        fact = self._step("fact_treasure_found",
                          lambda: facts.number_facts(facts.accepted(resolved)))
        rejects = self._step("fact_rejects", lambda: facts.rejects(resolved))
        return GeocachingStar(dim_day, dim_type, dim_rain, summary, profile, dim_user, hourly,
                              fact, rejects, logs, resolved, totals, self.run_id)


SOURCES = ["treasure_log", "treasures", "treasure_stages", "stages", "hunters", "cities",
           "countries", "weather_responses"]


def geocaching_star(spark: SparkSession, sf_dir: str,
                    reload: bool = False) -> GeocachingStar | StoredStar:
    """The stored star of the raw tables in ``sf_dir``.

    It is loaded if no finished run has read the files as they are now, or if ``reload`` asks
    for a full refresh.
    """
    store = warehouse(spark, sf_dir, "geocaching")
    state = input_state(spark, sf_dir, SOURCES)
    return run_night(spark, RawTables(spark, sf_dir), store, state, repeat=reload)


class RawBefore:
    """Raw tables as a load before ``cutoff`` saw them: what came later is hidden."""

    ARRIVAL = {"treasure_log": "log_time", "hunters": "extract_date", "weather_responses": "fetched_at"}

    def __init__(self, raw: RawTables, cutoff: _dt.date):
        self._raw, self._cutoff = raw, cutoff

    def __getattr__(self, name: str) -> DataFrame:
        rows = getattr(self._raw, name)
        came = self.ARRIVAL.get(name)
        return rows if came is None else rows.filter(F.col(came) < F.lit(self._cutoff))


def run_night(spark: SparkSession, raw: RawTables | RawBefore, store: TableStore, state: str,
              previous: str | None = None, repeat: bool = False) -> GeocachingStar | StoredStar:
    """One nightly load over the input ``state``, going on from the run ``previous``.

    A night that has finished is not loaded again unless ``repeat`` asks for it, and one that
    stopped is taken up again.
    """
    done = None if repeat else finished_run(store, state)
    if done:
        return StoredStar(store, done)
    run_id = open_run(store, state)
    star = GeocachingLoad(spark, raw, store, run_id=run_id, previous=previous).run()
    close_run(store, run_id)
    return star


def two_nights(spark: SparkSession, sf_dir: str,
               cutoff: _dt.date) -> tuple:
    """A lasting warehouse, its star after a load of what came before ``cutoff``, and after an update."""
    store = warehouse(spark, sf_dir, f"geocaching-since-{cutoff.isoformat()}")
    state, raw = input_state(spark, sf_dir, SOURCES), RawTables(spark, sf_dir)
    one = run_night(spark, RawBefore(raw, cutoff), store, f"{state}-first")
    return store, one, run_night(spark, raw, store, f"{state}-update", one.run_id)
