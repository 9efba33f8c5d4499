"""Surnames typical of the department where people were born."""

from pyspark.sql import DataFrame, Window, functions as F

from obitus.functions import department_of, is_located

# Ends the surname in a full name.
SURNAME_END = "*"


def characteristic_surnames(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` surnames per department of birth with the highest score:
    ``department, rank, surname, people, expected, score``.

    ``expected`` is a surname's share of all people times the people born in the
    department, and the score ``people * ln(people / expected)``.  Records equal in
    name, sex, birth date and birth place are one person.  Ties go to more people,
    then to the first surname in code-point order.
    """
    surname = F.substring_index("full_name", SURNAME_END, 1)
    named = records.filter(is_located("birth_place_code") & F.col("full_name").contains(SURNAME_END) & (surname != ""))
    persons = named.select("full_name", "sex", "birth_date", "birth_place_code").distinct()
    counts = persons.groupBy(department_of("birth_place_code").alias("department"), surname.alias("surname")).agg(
        F.count(F.lit(1)).alias("people")
    )
    # Totals are joined rather than taken over a window, which would send a whole
    # surname or department to one task.
    by_surname = counts.groupBy("surname").agg(F.sum("people").alias("of_surname"))
    by_department = counts.groupBy("department").agg(F.sum("people").alias("born"))
    total = counts.agg(F.sum("people")).scalar()
    scored = (
        counts.join(by_surname, "surname").join(by_department, "department").withColumn("total", total)
        .withColumn("expected", F.col("of_surname") * F.col("born") / F.col("total"))
        .withColumn("score", F.col("people") * F.log(F.col("people") / F.col("expected")))
    )
    order = Window.partitionBy("department").orderBy(F.desc("score"), F.desc("people"), "surname")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "department", "rank", "surname", "people", "expected", "score"
    )
