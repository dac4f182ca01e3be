"""Command line for the delivery jobs.

    spark-submit -m viewtrend.cli viewing-profile --start 2022-04-01 --end 2022-04-30 \\
        --input /data/watch --output /out/profile [--jdbc-url URL --jdbc-user U --jdbc-password P]

    python -m viewtrend.cli keyword-leaderboard --range 2022-06-01:2022-06-14 --range 2022-07-01:2022-07-14 \\
        --input /data/search --output /out/leaderboard

    python -m viewtrend.cli search-trend --range ... --input /data/search --dictionary /data/keyword_category.csv \\
        --jdbc-url URL

    python -m viewtrend.cli warehouse-refresh --start 2022-04-01 --end 2022-04-30 --range ... --watch /data/watch \\
        --search /data/search --dictionary /data/keyword_category.csv --jdbc-url URL

    python -m viewtrend.cli erase-contracts --contracts /requests/july.txt --log /landed/watch_log.parquet \\
        --state /requests/july-state --jdbc-url URL

    python -m viewtrend.cli report NAME --tables /warehouse/landed [--output /out/NAME]
"""

from __future__ import annotations

import argparse

from viewtrend.plans import jobs
from viewtrend.plans.erasure import erase_contracts
from viewtrend.session import get_session


def _ranges(values: list[str]) -> list[tuple[str, str]]:
    return [tuple(v.split(":", 1)) for v in values]


def _warehouse(args) -> jobs.Warehouse | None:
    if not args.jdbc_url:
        return None
    props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password), ("driver", args.jdbc_driver)) if v}
    return jobs.Warehouse(args.jdbc_url, props, args.jdbc_connections)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="viewtrend")
    sub = parser.add_subparsers(dest="command", required=True)

    def with_jdbc(p):
        p.add_argument("--jdbc-url")
        p.add_argument("--jdbc-user")
        p.add_argument("--jdbc-password")
        p.add_argument("--jdbc-driver")
        p.add_argument("--jdbc-connections", type=int)

    p = sub.add_parser("viewing-profile")
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--mode", default="errorifexists")
    p.add_argument("--lenient", action="store_true", help="skip missing days instead of failing")
    p.add_argument("--files", type=int)
    p.add_argument("--malformed", choices=["fail", "drop"], default="drop", help="what to do with damaged lines")
    p.add_argument("--quarantine", help="set damaged lines aside in this folder, then do as --malformed says")
    with_jdbc(p)

    p = sub.add_parser("keyword-leaderboard")
    p.add_argument("--range", action="append", required=True, help="START:END, repeatable")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--mode", default="errorifexists")
    with_jdbc(p)

    p = sub.add_parser("search-trend")
    p.add_argument("--range", action="append", required=True)
    p.add_argument("--input", required=True)
    p.add_argument("--dictionary", required=True)
    with_jdbc(p)

    p = sub.add_parser("warehouse-refresh", help="replace the profile, leaderboard and trend tables together, or none of them")
    p.add_argument("--start", required=True, help="first day of viewing")
    p.add_argument("--end", required=True)
    p.add_argument("--range", action="append", required=True, help="START:END of searches, repeatable")
    p.add_argument("--watch", required=True)
    p.add_argument("--search", required=True)
    p.add_argument("--dictionary", required=True)
    p.add_argument("--lenient", action="store_true", help="skip missing days instead of failing")
    with_jdbc(p)

    p = sub.add_parser("erase-contracts", help="remove contracts from the landed viewing log and the warehouse profile")
    p.add_argument("--contracts", required=True, help="text file with one contract per line")
    p.add_argument("--log", required=True, help="landed viewing log, partitioned by day")
    p.add_argument("--state", required=True, help="folder for this list; a stopped run continues from it")
    with_jdbc(p)

    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--tables", required=True, help="folder with watch_log, search_log and keyword_genre Parquet tables")
    p.add_argument("--output", help="write the report here as Parquet; otherwise print it")

    args = parser.parse_args(argv)
    spark = get_session()
    if args.command == "viewing-profile":
        jobs.viewing_profile_job(spark, args.start, args.end, args.input, args.output, _warehouse(args), args.mode,
                                 strict=not args.lenient, num_files=args.files,
                                 malformed={"fail": "FAILFAST", "drop": "PERMISSIVE"}[args.malformed], quarantine=args.quarantine)
    elif args.command == "keyword-leaderboard":
        jobs.keyword_leaderboard_job(spark, _ranges(args.range), args.input, args.output, _warehouse(args), args.mode)
    elif args.command == "search-trend":
        jobs.search_trend_job(spark, _ranges(args.range), args.input, args.dictionary, _warehouse(args))
    elif args.command == "warehouse-refresh":
        if not args.jdbc_url:
            parser.error("warehouse-refresh needs --jdbc-url")
        rows = jobs.warehouse_refresh_job(spark, (args.start, args.end), _ranges(args.range), args.watch, args.search, args.dictionary,
                                          _warehouse(args), strict=not args.lenient)
        for table, count in rows.items():
            print(f"{table}: {count} rows")
    elif args.command == "erase-contracts":
        demands = spark.read.text(args.contracts).withColumnRenamed("value", "Contract")
        erase_contracts(demands, args.log, args.state, _warehouse(args)).orderBy("log_day").show(1000, truncate=False)
    else:
        from viewtrend.plans import reports

        df = reports.REPORTS[args.name](spark, args.tables)
        if args.output:
            df.write.parquet(args.output)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
