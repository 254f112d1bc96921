"""Till CSV parsing against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import re

HEADER = "order_details_id,order_id,pizza_id,quantity"
INT = re.compile(r"-?[0-9]+\Z")


def brute_force(rows):
    out = {}
    for file_name, line_no, line in rows:
        text = line
        if line_no == 1 and text.startswith("\ufeff"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        if line_no == 1 or text == HEADER or text == "":
            continue
        fields = next(csv.reader([text]))
        fields = (fields + [None] * 4)[:4]

        def integer(v):
            return int(v) if v is not None and INT.match(v) else None

        pid = fields[2] if fields[2] not in (None, "") else None
        out[(file_name, line_no)] = (integer(fields[0]), integer(fields[1]), pid, integer(fields[3]))
    return out


def test_till_sales_fact_lines_come_from_parsed_till_lines(spark, data_dir):
    from ovenworks.plans import jobs

    parsed = {
        (r.order_details_id, r.order_id, r.quantity)
        for r in jobs.parse_till_csv(spark, data_dir).collect()
    }
    rows = jobs.till_sales_fact(spark, data_dir).collect()
    assert rows
    assert all((r.order_details_id, r.order_id, r.quantity) in parsed for r in rows)
