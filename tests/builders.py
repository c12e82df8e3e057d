"""Small hand-built input tables for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from dealerpulse.sources.schemas import (
    BRIEF_STORE,
    CATEGORIES,
    DEALER_MASTER,
    DEALER_MONTH,
    INVOICE_LINES,
    MODEL_REPLIES,
    PURCHASE_ORDERS,
    VISIT_CHANGES,
)

LOADED = datetime(2026, 9, 2, tzinfo=timezone.utc)
CATEGORY_ROWS = [(1, "Brake Systems", "Brake_Systems"), (2, "Lighting", "Lighting"), (3, "Unknown", "Unknown")]


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def lines(spark, rows):
    """rows: dicts with any invoice_lines fields; the rest get defaults."""
    out = []
    for i, r in enumerate(rows, 1):
        d = {
            "line_id": i, "dealer_code": "D1", "country": "C1", "dealer_master_country": "C1", "region": "R1",
            "dealer_city": "City", "district_area": "D0", "invoice_date": date(2026, 8, 10), "invoice_number": f"I{i}",
            "customer_code": f"K{i}", "part_number": "P", "quantity": 1, "aftersales_category": "Brake Systems",
            "net_amount": 0, "sales_actual": None, "dealer_landing_price": 0, "purchase_actual": None,
            "loaded_at": LOADED,
        }
        d.update(r)
        for m in ("net_amount", "sales_actual", "dealer_landing_price", "purchase_actual"):
            d[m] = money(d[m])
        out.append(tuple(d[f] for f in INVOICE_LINES.fieldNames()))
    return spark.createDataFrame(out, INVOICE_LINES)


def monthly(spark, rows):
    out = []
    for r in rows:
        d = {"dealer_code": "D1", "year": 2026, "month": 8, "sales_actual_YTD": None, "sales_actual_MTD": None,
             "sales_target_MTD": None, "purchase_actual_MTD": None, "purchase_target_MTD": None}
        d.update(r)
        out.append(tuple(money(d[f]) if f.endswith(("YTD", "MTD")) else d[f] for f in DEALER_MONTH.fieldNames()))
    return spark.createDataFrame(out, DEALER_MONTH)


def master(spark, rows):
    out = []
    for r in rows:
        d = {"dealer_code": "D1", "dealer_name": "Dealer", "country": "C1", "region": "R1", "dealer_city": "City"}
        d.update(r)
        out.append(tuple(d[f] for f in DEALER_MASTER.fieldNames()))
    return spark.createDataFrame(out, DEALER_MASTER)


def categories(spark, rows=CATEGORY_ROWS):
    return spark.createDataFrame(rows, CATEGORIES)


def orders(spark, rows):
    out = []
    for i, r in enumerate(rows, 1):
        d = {"order_line_id": i, "dealer_code": "D1", "order_number": "O1", "order_date": date(2026, 3, 1),
             "part_number": "P", "aftersales_category": "X", "quantity": 1, "order_value": money(1)}
        d.update(r)
        out.append(tuple(d[f] for f in PURCHASE_ORDERS.fieldNames()))
    return spark.createDataFrame(out, PURCHASE_ORDERS)


def changes(spark, rows):
    out = []
    for i, r in enumerate(rows, 1):
        d = {"seq": i, "received_at": datetime(2026, 9, 1, 12, tzinfo=timezone.utc), "target": "capture",
             "path_dealer_code": "D1", "path_visit_id": "v1", "body": "{}"}
        d.update(r)
        out.append(tuple(d[f] for f in VISIT_CHANGES.fieldNames()))
    return spark.createDataFrame(out, VISIT_CHANGES)


def replies(spark, rows):
    out = []
    for i, r in enumerate(rows, 1):
        d = {"reply_id": i, "dealer_code": "D1", "run_date": "2026-09-01", "stop_reason": "end_turn", "content": []}
        d.update(r)
        out.append(tuple(d[f] for f in MODEL_REPLIES.fieldNames()))
    return spark.createDataFrame(out, MODEL_REPLIES)


def briefs(spark, rows):
    out = []
    for r in rows:
        d = {"dealer_code": "D1", "run_date": "2026-09-01", "generated_at": datetime(2026, 9, 1, 8, tzinfo=timezone.utc),
             "summary": "s", "pitch": [], "top_issues": []}
        d.update(r)
        out.append(tuple(d[f] for f in BRIEF_STORE.fieldNames()))
    return spark.createDataFrame(out, BRIEF_STORE)
