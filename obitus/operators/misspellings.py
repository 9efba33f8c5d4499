"""Death records whose names differ by typing errors."""

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from obitus.sources.storage import new_run_folder, write_parquet

# Fields that the spellings of one death share.
SAME = ["sex", "birth_date", "death_date"]
# Characters that may be added, removed or replaced between two spellings.
CHANGES = 2
# Names with equal ``SAME`` fields up to which each is compared with each.  Cutting
# them into pieces gives about 50 rows per name, all to be shuffled.
COMPARED = 100


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_run_folder(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def alike_names(spellings: DataFrame, changes: int = CHANGES, compared: int = COMPARED) -> DataFrame:
    """Pairs ``a, b`` of names in a group of ``SAME`` fields that turn into each
    other by at most ``changes`` changes of one character, with the ``records`` of
    each (``a_records, b_records``).

    Groups of up to ``compared`` names are compared in full where the shuffle that
    counts them has put them.  Names of larger groups meet over equal pieces.
    """
    counted = spellings.select(*SAME, "full_name", "records", F.count(F.lit(1)).over(Window.partitionBy(*SAME)).alias("names"))
    few = counted.filter((F.col("names") > 1) & (F.col("names") <= compared))
    a, b = (few.select(*SAME, F.col("full_name").alias(x), F.col("records").alias(f"{x}_records")) for x in "ab")
    pairs = a.join(b, SAME).filter("a < b").unionByName(_sharing_pieces(counted.filter((F.col("names") > 1) & (F.col("names") > compared)), changes))
    return pairs.filter(F.levenshtein("a", "b", changes) >= 0)


def _sharing_pieces(spellings: DataFrame, changes: int) -> DataFrame:
    """Pairs of names in a group that may be alike.

    If the shorter name is cut into ``changes`` + 1 pieces, one of them stands
    unchanged in the longer name, moved by at most ``changes`` places.  Names
    meet only where such a piece is equal, not all within a group.
    """
    pieces = changes + 1

    def cut(side: str, less: list[int], moves: list[int]) -> DataFrame:
        """Pieces of names ``less`` characters shorter, taken ``moved`` places on."""
        ways = F.array(*[
            F.struct(F.lit(x).alias("less"), F.lit(k).alias("number"), F.lit(moved).alias("moved"))
            for x in less for k in range(pieces) for moved in moves
        ])
        length = F.char_length("full_name") - F.col("less")
        start, end = (F.floor(length * (F.col("number") + k) / pieces).cast("int") for k in (0, 1))
        found = spellings.select("*", F.inline(ways)).withColumns({"length": length, "start": start + F.col("moved"), "size": end - start})
        text = F.substring("full_name", F.col("start") + 1, F.col("size"))
        return found.filter("length >= 0 AND start >= 0").select(
            *SAME, F.col("full_name").alias(side), F.col("records").alias(f"{side}_records"), "length", "number", text.alias("text")
        )

    shorter, longer = cut("a", [0], [0]), cut("b", list(range(pieces)), list(range(-changes, pieces)))
    met = shorter.join(longer, [*SAME, "length", "number", "text"]).filter("a <> b")
    return met.filter(F.levenshtein("a", "b", changes) >= 0).select(*SAME, "a", "a_records", "b", "b_records").distinct()


def linked_names(pairs: DataFrame) -> DataFrame:
    """The first name (``death``) that each ``full_name`` reaches over a chain of
    pairs, with the name's ``records``.

    Each turn passes the first name known so far to all partners, so there are as
    many turns as the longest chain has steps.
    """
    ways = F.array(F.struct("a", "b", F.col("a_records").alias("records")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("b_records").alias("records")))
    both = _stored(pairs.select(*SAME, F.inline(ways)), "alike-names")
    first = _stored(both.groupBy(*SAME, "a", "records").agg(F.least("a", F.min("b")).alias("death")), "linked-names")
    both = both.drop("records")
    while True:
        heard = both.join(first.withColumnsRenamed({"a": "b", "death": "other"}), [*SAME, "b"]).groupBy(*SAME, "a").agg(F.min("other").alias("other"))
        moved = first.join(heard, [*SAME, "a"]).select(*SAME, "a", "records", F.least("death", "other").alias("death"), (F.col("other") < F.col("death")).alias("moved"))
        moved = _stored(moved, "linked-names")
        if moved.filter("moved").isEmpty():
            return first.withColumnRenamed("a", "full_name")
        first = moved.drop("moved")


def link_misspelled(records: DataFrame, changes: int = CHANGES, compared: int = COMPARED) -> DataFrame:
    """Settle on one spelling per death.

    Records with equal and known sex, birth date and death date are one death if
    a chain of names leads from one to the other, each step by at most ``changes``
    changes.  Returns one row per name, sex and dates: ``settled_name`` (the
    spelling on most lines of the death, of equal ones the first in code-point
    order), ``spellings`` (different names of the death) and ``records`` (lines).
    Records without sex or dates keep their name.  ``compared`` is that of
    ``alike_names``; the result is the same for any.
    """
    spellings = _stored(records.groupBy("full_name", *SAME).agg(F.count(F.lit(1)).alias("records")), "spellings")
    known = spellings.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in SAME]))
    linked = linked_names(alike_names(known, changes, compared))
    settled = linked.groupBy(*SAME, "death").agg(
        F.min(F.struct((-F.col("records")).alias("order"), "full_name"))["full_name"].alias("settled_name"),
        F.count(F.lit(1)).alias("spellings"),
    )
    settled = linked.join(settled, [*SAME, "death"]).drop("death", "records")
    return spellings.join(settled, ["full_name", *SAME], "left").select(
        "full_name", *SAME, F.coalesce("settled_name", "full_name").alias("settled_name"),
        F.coalesce("spellings", F.lit(1)).alias("spellings"), "records",
    )
