"""Run one batch report over a data folder and store the result.

    python -m obitus REPORT DATA_FOLDER OUTPUT [--format parquet|json]
    python -m obitus analysis DATA_FOLDER OUTPUT_FOLDER
    python -m obitus store RAW_FOLDER DATA_FOLDER [--sheets SHEET_FOLDER]
    python -m obitus life_expectancy_from_files RAW_FOLDER OUTPUT_FOLDER [--sheets SHEET_FOLDER]
    python -m obitus --list

REPORT is a function of ``obitus.plans.batch`` (``--list`` shows them).
The output is written with Spark, replacing any previous one.  ``analysis``
runs the full analysis (stored deaths and bands, quality counts, means,
rankings, life expectancy, map tables) into tables under OUTPUT_FOLDER.
``store`` turns register text files and the workbook's sheets, exported as CSV
files into the same or another folder, into the tables the reports read.
``life_expectancy_from_files`` goes from the same files to life expectancy in one
run and leaves the deaths, the population bands and the result as tables.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from obitus.plans import analysis, batch, loads, tables


# Commands besides the reports.
JOBS = ["analysis", "life_expectancy_from_files", "store"]


def reports() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(batch, inspect.isfunction) if fn.__module__ == batch.__name__
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m obitus", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--sheets", help="folder of the sheet exports, if not RAW_FOLDER")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    available = reports()
    if args.list:
        print("\n".join(sorted(available) + JOBS))
        return 0
    if not (args.report and args.data_folder and args.output) or args.report not in [*available, *JOBS]:
        parser.print_help()
        return 2
    spark = SparkSession.builder.appName(f"obitus {args.report}").getOrCreate()
    if args.report == "store":
        loads.store_raw_files(spark, args.data_folder, args.sheets or args.data_folder, args.output)
        return 0
    if args.report == "life_expectancy_from_files":
        found = analysis.life_expectancy_from_files(spark, args.data_folder, args.sheets or args.data_folder, args.output)
        found.write.mode("overwrite").parquet(f"{args.output}/life_expectancy")
        return 0
    if args.report == "analysis":
        contents = analysis.analysis_run(
            spark,
            tables.register_text_lines(spark, args.data_folder),
            tables.bands(spark, args.data_folder),
            tables.table(spark, args.data_folder, tables.DEPARTMENT_FEATURES),
            args.output,
        )
        contents.show(truncate=False)
        return 0
    result = available[args.report](spark, args.data_folder)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
