"""CSV uploads bind columns by header name and replace only their own store and day."""

from __future__ import annotations

import os
import tempfile
from freshprice.sources.upload_files import read_upload_files


def _write(folder, name, text, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_columns_bind_by_header(spark):
    root = tempfile.mkdtemp(prefix="freshprice-csv-")
    t = 1779256800  # 2026-05-20 06:00 UTC
    _write(os.path.join(root, "store_id=BE01"), "a.csv",
           "item_id,name_fr,name_nl,current_price,stock,expiry_date,sales_velocity_7d\n"
           "000000000000000001,Pain,Brood,3.49,17,2026-05-20,4.2\n", t)
    # Same columns, another order, and a quoted name holding a comma.
    _write(os.path.join(root, "store_id=BE02"), "b.csv",
           "expiry_date,current_price,item_id,stock,name_nl,name_fr,sales_velocity_7d\n"
           '2026-05-21,5.99,000000000000000004,12,"Kaas, jong","Fromage, jeune",\n\n', t + 60)
    rows = {r["item_id"]: r for r in read_upload_files(spark, root).collect()}
    assert rows["000000000000000001"]["store_id"] == "BE01" and rows["000000000000000001"]["line_no"] == 1
    b = rows["000000000000000004"]
    assert (b["store_id"], b["current_price"], b["expiry_date"], b["name_fr"], b["stock"]) == (
        "BE02", "5.99", "2026-05-21", "Fromage, jeune", "12")
    assert b["sales_velocity_7d"] is None
