"""Command line: run the warehouse jobs against a folder of raw feeds.

    python -m martworks refresh --raw /data/landing [--scope all|staging|marts]
    python -m martworks next-refresh --raw /data/landing
    python -m martworks check [--layer all|staging|marts]
    python -m martworks freshness --raw /data/landing [--as-of 2026-01-02T00:00:00]
    python -m martworks incremental --raw /data/landing
    python -m martworks publish-orders --raw /data/landing
    python -m martworks snapshots --raw /data/landing
    python -m martworks stream-orders --landing /data/landing/orders --raw /data/landing
    python -m martworks stream-profile --landing /data/landing/profile_log

The session comes from the usual Spark configuration (``spark-submit`` options or
``spark-defaults.conf``); state goes under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from martworks.plans import incremental, quality, refresh, snapshots
from martworks.plans.publishing import AuditedOrders
from martworks.plans.staging import stage_from_dir
from martworks.plans.warehouse import SNAPSHOTS, Warehouse
from martworks.session import build_session, job_dir
from martworks.sources.raw import read_raw
from martworks.streaming.orders import order_stream_tables, run_orders_upsert_stream
from martworks.streaming.profile import profile_stream_tables, run_profile_scd2_stream


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martworks")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh", help="build staging and marts, run the declared checks")
    p.add_argument("--raw", required=True)
    p.add_argument("--scope", choices=refresh.SCOPES, default="all")
    p.add_argument("--target", default="dev")
    p = sub.add_parser("next-refresh", help="refresh the standing warehouse, loading only new orders")
    p.add_argument("--raw", required=True)
    p.add_argument("--target", default="dev")
    p = sub.add_parser("check", help="run the declared checks on the warehouse as it stands")
    p.add_argument("--layer", choices=refresh.SCOPES, default="all")
    p.add_argument("--target", default="dev")
    p = sub.add_parser("freshness", help="age of the newest row of each timed raw feed")
    p.add_argument("--raw", required=True)
    p.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None, help="now, if not given")
    p = sub.add_parser("incremental", help="one incremental run of the order fact")
    p.add_argument("--raw", required=True)
    p = sub.add_parser("publish-orders", help="audit the landed order files and publish those that pass")
    p.add_argument("--raw", required=True)
    p = sub.add_parser("snapshots", help="apply the profile extracts taken since the last run")
    p.add_argument("--raw", required=True)
    p = sub.add_parser("stream-orders", help="upsert landing order files into the fact")
    p.add_argument("--landing", required=True)
    p.add_argument("--raw", required=True, help="folder with raw_customers for names")
    p = sub.add_parser("stream-profile", help="keep type-2 profile history from log files")
    p.add_argument("--landing", required=True)
    args = parser.parse_args(argv)

    spark = build_session(master=None)
    if args.command == "refresh":
        built, checks = refresh.refresh_warehouse(spark, args.raw, args.scope, args.target)
        built.show(truncate=False)
        checks.where("status <> 'pass'").show(100, truncate=False)
    elif args.command == "next-refresh":
        changes, checks = refresh.refresh_standing_warehouse(spark, args.raw, args.target)
        changes.show(truncate=False)
        checks.where("status <> 'pass'").show(100, truncate=False)
    elif args.command == "check":
        refresh.check_standing_warehouse(spark, args.layer, args.target).show(100, truncate=False)
    elif args.command == "freshness":
        quality.source_freshness(spark, args.raw, args.as_of or dt.datetime.now()).show(truncate=False)
    elif args.command == "incremental":
        out = incremental.incremental_run(
            spark, stage_from_dir(spark, args.raw, "stg_orders"),
            stage_from_dir(spark, args.raw, "stg_customers"))
        print(f"{out.count()} rows in the incremental order fact")
    elif args.command == "publish-orders":
        orders = AuditedOrders(Warehouse(spark))
        orders.publish(read_raw(spark, args.raw, "raw_orders"), stage_from_dir(spark, args.raw, "stg_customers"))
        orders.audits().where("outcome = 'held'").show(100, truncate=False)
    elif args.command == "snapshots":
        warehouse = snapshots.apply_new_extracts(
            spark, stage_from_dir(spark, args.raw, "stg_customer_snapshot_source"))
        warehouse.table(SNAPSHOTS, f"{snapshots.SNAPSHOT_TABLE}_runs").orderBy("snapshot_at").show()
    elif args.command == "stream-orders":
        tables = order_stream_tables(Warehouse(spark))
        run_orders_upsert_stream(spark, args.landing,
                                 lambda: stage_from_dir(spark, args.raw, "stg_customers"),
                                 job_dir(spark, "streams", "orders"), tables,
                                 available_now=False).awaitTermination()
    elif args.command == "stream-profile":
        tables = profile_stream_tables(Warehouse(spark))
        run_profile_scd2_stream(spark, args.landing, job_dir(spark, "streams", "profile"),
                                tables, available_now=False).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
