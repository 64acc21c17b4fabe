"""Files whose layouts differ."""

from __future__ import annotations

import os

from tablecheck.plans.drift import read_drifted
from tests.oracle import bag

FILES = {
    "as declared": "id,name,size\n1,a,5\n2,,x\n",
    "moved": "﻿size,name,id\n6,b,3\n",
    "less": "name,id\n\"c,d\",4\n  \n",
    "more=1": "COUNTRY,ID,Name,SIZE,name\nZZ,5,e,7,other\nZZ\n",
    "header only": "id,name,size\n",
}


def test_values_go_where_the_header_says(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, text in FILES.items():
        with open(f"{scratch}/in/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write(text)
    rows, layouts = read_drifted(spark, f"{scratch}/in", "id int, name string, size int")
    assert bag(rows.drop("source_file").collect()) == bag([
        (1, "a", 5), (2, None, None), (3, "b", 6), (4, "c,d", None), (None, "  ", None), (5, "e", 7), (None, None, None)])
    told = {os.path.basename(row.source_file).replace("%20", " ").removesuffix(".csv"): (row.missing, row.unknown) for row in layouts.collect()}
    assert told == {"as declared": ([], []), "moved": ([], []), "less": (["size"], []), "more=1": ([], ["COUNTRY", "name"]), "header only": ([], [])}
