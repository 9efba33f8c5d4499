"""Map outlines: GeoJSON features, one per department."""

from pyspark.sql import DataFrame, functions as F

# Members of a feature that are read; the geometry stays JSON text.
FEATURE_SCHEMA = "struct<properties: struct<code: string, nom: string>, geometry: string>"


def parse_department_features(features: DataFrame, column: str = "feature") -> DataFrame:
    """One row per outline: ``feature_no, code, name, geometry``.

    The JSON text is read with a declared schema, so escapes in names are
    decoded and key order or spacing do not matter; the geometry is kept
    as JSON text for a map library to draw.
    """
    f = F.from_json(F.col(column), FEATURE_SCHEMA)
    return features.select(
        "feature_no",
        f.properties.code.alias("code"),
        f.properties.nom.alias("name"),
        f.geometry.alias("geometry"),
    )


def read_feature_collection(spark, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection file into ``feature_no, feature``
    rows, each feature kept as JSON text."""
    doc = spark.read.schema("features array<string>").option("multiLine", True).json(path)
    return doc.select(F.posexplode("features").alias("pos", "feature")).select(
        (F.col("pos") + 1).cast("long").alias("feature_no"), "feature"
    )
