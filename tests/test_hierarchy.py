"""Tree id decoding: fixed examples and agreement with an independent encoder."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.hierarchy import decode_path, path_level
from tessera.plans.warehouse import decode_org_hierarchy

EXAMPLES = {
    "5AC0": "/1/1/", "6AC0": "/2/1/", "7AC0": "/3/1/", "7B40": "/3/2/", "7BC0": "/3/3/",
    "7C20": "/3/4/", "58": "/1/", "A2": "/8/", "C110": "/16/", "DBF0": "/79/", "E00440": "/80/",
    "52C0": "/1.1/", "3F80": "/", "": "/",
    # A valid step followed by an unknown prefix, and by a token cut short.
    "59E0": "/1/", "5D": "/1/",
}


def encode(steps: list[tuple[int, str]]) -> str:
    """Independent encoder: (value, separator) steps to hex, padding with zero bits."""
    bits = ""
    for value, sep in steps:
        last = "1" if sep == "/" else "0"
        if value < 4:
            v = format(value, "02b")
            bits += "01" + v + last
        elif value < 8:
            v = format(value - 4, "02b")
            bits += "100" + v + last
        elif value < 16:
            v = format(value - 8, "03b")
            bits += "101" + v + last
        elif value < 80:
            v = format(value - 16, "06b")
            bits += "110" + v[0:2] + "1" + v[2] + "1" + v[3:6] + last
        else:
            v = format(value - 80, "010b")
            bits += "1110" + v[0:3] + "1" + v[3:6] + "1" + v[6] + "1" + v[7:10] + last
    bits += "0" * (-len(bits) % 8)
    return "".join(format(int(bits[i:i + 4], 2), "X") for i in range(0, len(bits), 4))


def test_examples(spark):
    df = spark.createDataFrame([(k,) for k in EXAMPLES] + [(None,)], "h string")
    got = {r[0]: r[1] for r in df.select("h", decode_path(F.col("h"))).collect()}
    for k, v in EXAMPLES.items():
        assert got[k] == v, k
    assert got[None] == "/"


def test_round_trip_random_paths(spark):
    rnd = random.Random(3)
    cases = []
    for _ in range(300):
        steps = [(rnd.choice([rnd.randint(0, 3), rnd.randint(4, 7), rnd.randint(8, 15),
                              rnd.randint(16, 79), rnd.randint(80, 1103)]),
                  "/" if rnd.random() < 0.8 else ".") for _ in range(rnd.randint(1, 5))]
        steps[-1] = (steps[-1][0], "/")
        path = "/" + "".join(f"{v}{s}" for v, s in steps)
        cases.append((encode(steps), path))
    df = spark.createDataFrame(cases, "h string, p string")
    bad = df.where(decode_path(F.col("h")) != F.col("p")).collect()
    assert not bad


def test_level_and_job_columns(spark):
    df = spark.createDataFrame([(1, "5AC0"), (2, None), (3, "52C0")], "businessentityid long, org_node string")
    got = {r[0]: (r[1], r[2]) for r in decode_org_hierarchy(df).collect()}
    assert got == {1: ("/1/1/", 2), 2: ("/", 0), 3: ("/1.1/", 1)}


@pytest.mark.parametrize("path,level", [("/", 0), ("/1/", 1), ("/1/2/3/", 3)])
def test_path_level(spark, path, level):
    assert spark.range(1).select(path_level(F.lit(path))).first()[0] == level


def python_decode(hex_text):
    """Independent bit-by-bit decoder used as the expected value."""
    if not hex_text:
        return "/"
    bits = "".join(format(int(c, 16), "04b") for c in hex_text).rstrip("0")
    classes = [("1110", 18, [5, 6, 7, 9, 10, 11, 13, 15, 16, 17], 80), ("110", 12, [4, 5, 7, 9, 10, 11], 16),
               ("101", 7, [4, 5, 6], 8), ("100", 6, [4, 5], 4), ("01", 5, [3, 4], 0)]
    path, i = "/", 0
    while i < len(bits):
        for prefix, size, positions, offset in classes:
            token = bits[i:i + size]
            if token.startswith(prefix) and len(token) == size:
                value = int("".join(token[p - 1] for p in positions), 2) + offset
                path += f"{value}{'/' if token[-1] == '1' else '.'}"
                i += size
                break
        else:
            break
    return path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_independent_decoder_on_employees(spark, folder):
    import os

    from conftest import data_root

    employees = spark.read.parquet(os.path.join(data_root(), folder, "employees.parquet"))
    got = {r[0]: r[1] for r in decode_org_hierarchy(employees).collect()}
    for r in employees.select("businessentityid", "org_node").collect():
        assert got[r[0]] == python_decode(r[1]), r[1]
