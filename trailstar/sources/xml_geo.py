"""The XML geography export: one document per file, countries with nested cities.

Documents are parsed with ``from_xml`` and a declared schema (no inference: inference would turn
postal codes into numbers and a lone city into a struct).  Those held in a table column are parsed
whole, inside the task that holds the row.  Files can be read by ``read_documents`` instead, which
deals the countries of a large file to many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstar.schemas import XML_DOCUMENT_SCHEMA


def parse_documents(files: DataFrame) -> DataFrame:
    """One row per country element: file_name and the parsed country struct."""
    doc = F.from_xml(F.col("content"), XML_DOCUMENT_SCHEMA, {"ignoreSurroundingSpaces": "false"})
    return (files.select("file_name", doc.alias("_doc"))
            .select("file_name", F.explode("_doc.country").alias("country")))


#: Declarations and the root element around the countries.
_AROUND = r"<\?[^>]*\?>|</?CountryList[^>]*>"
#: Nothing but countries without content, which have no closing tag.
_CLOSED = r"""^\s*(?:<country\b(?:[^"'<>/]++|"[^"]*+"|'[^']*+')*+/>\s*)*+$"""


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """XML files as pieces for ``parse_documents``: file_name and a small document as content.

    Files are cut after each country that has content, so Spark can split them at any size.  A piece
    also has the countries without content that stand before its last one.  Comments and character
    data that hold a country's closing tag are not supported.
    """
    text = F.regexp_replace("value", _AROUND, "")
    end = F.when(F.col("value").rlike(_CLOSED), "").otherwise("</country>")
    return (spark.read.text(path, lineSep="</country>")
            .select(F.col("_metadata.file_name").alias("file_name"), text.alias("value"))
            .filter(F.trim(F.regexp_replace("value", r"\s+", " ")) != "")
            .select("file_name", F.concat(F.lit("<CountryList>"), "value", end, F.lit("</CountryList>"))
                    .alias("content")))


def decode_city_id(text) -> F.Column:
    """16 bytes from base64 text; NULL when the text is not valid base64 of exactly 16 bytes."""
    raw = F.try_to_binary(F.col(text) if isinstance(text, str) else text, F.lit("base64"))
    return F.when(F.length(raw) == 16, raw)


def countries(parsed: DataFrame) -> DataFrame:
    return parsed.select(F.col("country._sc").alias("code"), F.col("country._lc").alias("code3"),
                         F.col("country._co_name").alias("name"), "file_name")


def city_elements(parsed: DataFrame) -> DataFrame:
    """One row per city element with its raw id text and the parent country's attributes."""
    return parsed.select(
        "file_name",
        F.col("country._sc").alias("country_code"),
        F.col("country._co_name").alias("parent_name"),
        F.explode("country.city").alias("c"),
    ).select(
        "file_name", "country_code", "parent_name",
        F.col("c._city_id").alias("city_id_text"),
        F.col("c._ci_name").alias("city_name"),
        F.col("c.geo.lat").alias("latitude"),
        F.col("c.geo.long").alias("longitude"),
        F.col("c._post").alias("postal_code"),
    ).withColumn("city_id", decode_city_id("city_id_text"))


CITY_COLUMNS = ["city_id", "city_name", "latitude", "longitude", "postal_code", "country_code"]


def cities(parsed: DataFrame) -> DataFrame:
    return city_elements(parsed).select(*CITY_COLUMNS)


def cities_by_country_name(parsed: DataFrame, country_table: DataFrame) -> DataFrame:
    """Each XML city with the code of the country whose name equals its parent's name exactly.

    Country names must be unique; a repeated name fails the job rather than duplicating cities.
    """
    names = (country_table.groupBy("name")
             .agg(F.min("code").alias("code"), F.count(F.lit(1)).alias("_n"))
             .select(F.col("name").alias("parent_name"),
                     F.when(F.col("_n") == 1, F.col("code"))
                     .otherwise(F.raise_error(F.lit("country name is not unique")))
                     .alias("country_code")))
    e = city_elements(parsed).select("city_id", "city_name", "parent_name")
    return e.join(names, "parent_name", "left").select("city_id", "city_name", "parent_name",
                                                       "country_code")
