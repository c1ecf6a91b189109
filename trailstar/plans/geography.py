"""Geography import, reconciliation and export as SQL load scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.sources import xml_geo


def import_geography(files: DataFrame) -> dict[str, DataFrame]:
    """Country rows, valid city rows (with file name) and quarantined city elements."""
    parsed = xml_geo.parse_documents(files)
    elements = xml_geo.city_elements(parsed)
    valid = elements.filter(F.col("city_id").isNotNull()).select(*xml_geo.CITY_COLUMNS, "file_name")
    quarantine = (elements.filter(F.col("city_id").isNull())
                  .select("file_name", "city_id_text", "city_name", "country_code",
                          F.lit("invalid_city_id").alias("reason")))
    return {"countries": xml_geo.countries(parsed).drop("file_name"), "cities": valid,
            "quarantine": quarantine}


CITY_VALUES = ["city_name", "latitude", "longitude", "postal_code", "country_code"]


def merge_cities(stored: DataFrame, imported: DataFrame) -> dict[str, DataFrame]:
    """Correct and extend ``stored`` cities with ``imported`` ones (which also have file_name).

    An imported value replaces the stored one unless it is NULL.  Cities of which the import holds
    two different rows are contradictory: their rows are set aside and change nothing.  Returns the
    merged table ``cities``, with ``change_kind`` (new, updated, unchanged or not_imported), and
    ``set_aside`` with file name and reason.  Merging the same import again changes nothing.
    """
    row = F.struct(*CITY_VALUES)
    per_city = imported.groupBy("city_id").agg(F.min(row).alias("_new"), F.max(row).alias("_other"))
    clear = per_city.filter(F.col("_new") == F.col("_other")).select("city_id", "_new")
    contradictory = per_city.filter(F.col("_new") != F.col("_other")).select("city_id")
    both = (stored.select("city_id", row.alias("_old"), F.lit(True).alias("_stored"))
            .join(clear, "city_id", "full"))
    merged = {c: F.coalesce(F.col(f"_new.{c}"), F.col(f"_old.{c}")) for c in CITY_VALUES}
    changed = ~F.struct(*[v.alias(c) for c, v in merged.items()]).eqNullSafe(F.col("_old"))
    kind = (F.when(F.col("_stored").isNull(), "new").when(F.col("_new").isNull(), "not_imported")
            .when(changed, "updated").otherwise("unchanged"))
    return {
        "cities": both.select("city_id", *[v.alias(c) for c, v in merged.items()],
                              kind.alias("change_kind")),
        "set_aside": imported.join(contradictory, "city_id").select(
            "file_name", F.base64("city_id").alias("city_id_text"), "city_name", "country_code",
            F.lit("contradictory_rows").alias("reason"))}


def _prepare(df: DataFrame, cols: list[str], collation: str | None) -> DataFrame:
    out = []
    for c in cols:
        col = F.col(c)
        if collation and dict(df.dtypes)[c] == "string":
            col = F.collate(col, collation)
        out.append(col.alias(c))
    return df.select(*out)


def reconcile(left: DataFrame, right: DataFrame, cols: list[str],
              collation: str | None = None) -> DataFrame:
    """Matching pairs on ``cols`` (duplicates multiply) and distinct non-NULL rows per side.

    Pairs are counted as the sum over keys of left count times right count, so a key repeated
    on both sides never materialises its pairs.
    """
    l = _prepare(left, cols, collation)
    r = _prepare(right, cols, collation)
    lc = l.dropna().groupBy(*cols).agg(F.count(F.lit(1)).alias("_ln"))
    rc = r.dropna().groupBy(*cols).agg(F.count(F.lit(1)).alias("_rn"))
    pairs = lc.join(rc, cols).agg(F.coalesce(F.sum(F.col("_ln") * F.col("_rn")), F.lit(0))
                                  .cast("long").alias("matched_pairs"))
    # Distinct non-NULL rows per side: the per-key counts above already hold one row per key.
    ld = lc.agg(F.count(F.lit(1)).alias("left_distinct"))
    rd = rc.agg(F.count(F.lit(1)).alias("right_distinct"))
    one = F.lit(1).alias("_one")
    return (pairs.select("*", one).join(ld.select("*", one), "_one")
            .join(rd.select("*", one), "_one").drop("_one"))


def _sql_text(c) -> F.Column:
    """A quoted SQL string literal with backslashes and apostrophes doubled, or NULL."""
    text = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.coalesce(F.concat(F.lit("'"), text, F.lit("'")),
                      F.lit("NULL"))


def _sql_number(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def load_script(files: DataFrame) -> DataFrame:
    """One INSERT statement per country element and per city element with a valid id.

    Statements are Spark SQL: the city id is its base64 text decoded with ``unbase64``.
    Executing them recreates the imported rows exactly.
    """
    parsed = xml_geo.parse_documents(files)
    c = xml_geo.countries(parsed)
    country_sql = F.concat(
        F.lit("INSERT INTO country2 (code, code3, name) VALUES ("),
        _sql_text(F.col("code")), F.lit(", "), _sql_text(F.col("code3")), F.lit(", "),
        _sql_text(F.col("name")), F.lit(");"))
    e = xml_geo.city_elements(parsed).filter(F.col("city_id").isNotNull())
    city_sql = F.concat(
        F.lit("INSERT INTO city2 (city_id, city_name, latitude, longitude, postal_code, "
              "country_code) VALUES (unbase64("), _sql_text(F.col("city_id_text")), F.lit("), "),
        _sql_text(F.col("city_name")), F.lit(", "),
        _sql_number(F.col("latitude")), F.lit(", "), _sql_number(F.col("longitude")), F.lit(", "),
        _sql_text(F.col("postal_code")), F.lit(", "), _sql_text(F.col("country_code")),
        F.lit(");"))
    return (c.select(F.lit("country").alias("kind"), "file_name", country_sql.alias("statement"))
            .unionByName(e.select(F.lit("city").alias("kind"), "file_name",
                                  city_sql.alias("statement"))))


def write_load_script(script: DataFrame, path: str) -> None:
    script.select("statement").write.mode("overwrite").text(path)
