"""Differences between tables, causes among alarms and episodes of schema drift, against plain Python versions."""

import datetime as dt
import os
import random

import pytest
from tablewatch.operators.causes import alarm_root_causes
from tablewatch.operators.compare import row_differences


def test_differences_of_keys_with_nulls_and_repeated_rows(spark):
    pick = random.Random(1)
    columns = ["k", "a", "b", "c"]

    def rows():
        made = [(pick.choice([*range(60), None]), pick.choice([None, 1, 2]), pick.choice([None, 1, 2]), pick.choice("xX")) for _ in range(90)]
        return made + made[:10]

    source, target = rows(), rows()
    target += [r for r in source if r[0] is not None and r[0] % 3 == 0]
    want = {}
    for key in {r[0] for r in source + target}:
        one, two = {r for r in source if r[0] == key}, {r for r in target if r[0] == key}
        if one == two:
            continue
        status = ("no_key" if key is None else "missing" if not two else "extra" if not one else
                  "conflicting" if len(one) > 1 or len(two) > 1 else "changed")
        names = [c for c, x, y in zip(columns, min(one, key=str), min(two, key=str)) if x != y] if status == "changed" else []
        want[key] = (status, len(one), len(two), names)
    kind = "k bigint, a int, b int, c string"
    one, two = spark.createDataFrame(source, kind), spark.createDataFrame([(*r, "audit") for r in target], kind + ", _source string")
    got = {r.k: (r.status, r.source_rows, r.target_rows, r.changed_columns) for r in row_differences(one, two, "k").collect()}
    assert got == want and {"no_key", "missing", "extra", "conflicting", "changed"} == {v[0] for v in want.values()}
    assert row_differences(one, one, "k").count() == 0


def hops_from(edges, root):
    """Fewest edges from ``root`` to every other node, level by level."""
    found, level, hops = {}, {root}, 0
    while level:
        hops += 1
        level = {b for a, b in edges if a in level} - found.keys() - {root}
        found |= {node: hops for node in level}
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_root_causes_equal_a_search_from_every_alarm(spark, seed):
    pick = random.Random(seed)
    names = [f"m{i}" for i in range(25)]
    edges = {(f"n.{pick.choice(names)}", f"n.{pick.choice(names)}") for _ in range(30)}  # cycles and loops are likely
    days = [dt.date(2026, 5, d) for d in (1, 2, 3)]
    alarms = [(day, pick.choice([name, name.upper() + " "])) for day in days for name in [*names, "unknown"] if pick.random() < 0.4]
    got = alarm_root_causes(spark.createDataFrame(alarms + alarms[:3], "alarm_date date, model_name string"),
                            spark.createDataFrame([(f"n.{n}", n.title()) for n in names], "node_id string, name string"),
                            spark.createDataFrame([*edges, *edges], "upstream_node string, downstream_node string")).collect()
    reach = {f"n.{n}": hops_from(edges, f"n.{n}") for n in names}
    want = set()
    for day, model in alarms:
        name = model.strip().lower()
        node = f"n.{name}" if name in names else None
        others = {f"n.{m.strip().lower()}" for d, m in alarms if d == day} & reach.keys()
        above = sorted((reach[o][node], o) for o in others if node in reach[o])
        nearest = above[0] if above else (None, None)
        want.add((day, model, node, len(above), len(others & reach.get(node, {}).keys()), nearest[1], nearest[0], not above))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
