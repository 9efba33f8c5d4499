"""Build register lines for tests.  All names and values are made up."""

from obitus.sources.register import REGISTER_LAYOUT


def register_line(full_name="NOM*PRENOM/", sex="1", birth="19500101", birth_code="42218",
                  birth_commune="VILLE", birth_country="", death="20200101", place="01004", certificate="17"):
    values = [full_name, sex, birth, birth_code, birth_commune, birth_country, death, place, certificate]
    return "".join(v.ljust(width)[:width] for v, (_, _, width) in zip(values, REGISTER_LAYOUT))


def lines_df(spark, rows):
    """``rows``: (file_name, value) pairs."""
    return spark.createDataFrame(rows, "file_name string, value string")
