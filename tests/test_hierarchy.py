"""Reporting hierarchy on hand-built employees, and against a brute-force search."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators import hierarchy

EMP_SCHEMA = "name string, user_id string, reports_to string, sales_person string"
ROLE_SCHEMA = "parent string, parenttype string, role string"

# (name, user, reports_to): E5 has no user, E7 and E8 report to each other.
WORKED = [
    ("E1", "a", None), ("E2", "b", "E1"), ("E3", "c", "E2"), ("E4", "d", "E1"),
    ("E5", None, "E1"), ("E6", "f", "E5"), ("E7", "x", "E8"), ("E8", "y", "E7"),
]


def _employees(spark, rows):
    return spark.createDataFrame([(n, u, r, None) for n, u, r in rows], EMP_SCHEMA)


def _pairs(df, key, value):
    out: dict[str, set[str]] = {}
    for r in df.collect():
        out.setdefault(r[key], set()).add(r[value])
    return out


def test_worked_subordinates_and_managers(spark):
    emp = _employees(spark, WORKED)
    subs = _pairs(hierarchy.subordinates(emp), "employee", "user")
    mgrs = _pairs(hierarchy.managers(emp), "employee", "user")
    assert subs["E1"] == {"b", "c", "d"}
    assert subs["E5"] == {"f"}
    assert subs["E7"] == {"x", "y"}
    assert mgrs["E3"] == {"a", "b"}
    assert "E6" not in mgrs


def test_worked_teams(spark):
    emp = _employees(spark, WORKED)
    roles = spark.createDataFrame([("z", "User", "Sales User")], ROLE_SCHEMA)
    team = _pairs(hierarchy.team_members(emp, roles), "user", "member")
    assert team["b"] == {"a", "b", "c"}
    assert team["z"] == {"z"}


def test_depth_and_cycles(spark):
    rows = WORKED + [("E9", "g", "NOBODY"), ("E10", "h", "E10"), ("E11", "i", "E7")]
    emp = _employees(spark, rows)
    depth = {r.employee: r for r in hierarchy.hierarchy_depth(emp).collect()}
    assert (depth["E1"].root, depth["E1"].depth, depth["E1"].dangling, depth["E1"].in_cycle) == ("E1", 0, False, False)
    assert (depth["E3"].root, depth["E3"].depth) == ("E1", 2)
    assert (depth["E9"].root, depth["E9"].depth, depth["E9"].dangling) == ("E9", 0, True)
    assert depth["E11"].in_cycle and depth["E11"].root is None and depth["E11"].depth is None
    cycles = {r.employee: r.cycle_length for r in hierarchy.reporting_cycles(emp).collect()}
    assert cycles == {"E7": 2, "E8": 2, "E10": 1}


def brute_force(rows):
    """Walk up and down with plain Python sets, one start at a time."""
    by_name = {n: (u, r) for n, u, r in rows}
    children: dict[str, list[str]] = {}
    for n, _, r in rows:
        children.setdefault(r, []).append(n)
    subs, mgrs = set(), set()
    for start in by_name:
        seen, stack = {start}, [start]
        while stack:
            for child in children.get(stack.pop(), []):
                user = by_name[child][0]
                if user is None:
                    continue
                subs.add((start, user))
                if child not in seen:
                    seen.add(child)
                    stack.append(child)
        seen, cur = {start}, start
        while True:
            parent = by_name[cur][1]
            if parent is None or parent not in by_name or by_name[parent][0] is None:
                break
            mgrs.add((start, by_name[parent][0]))
            if parent in seen:
                break
            seen.add(parent)
            cur = parent
    return subs, mgrs


@st.composite
def graphs(draw):
    n = draw(st.integers(min_value=1, max_value=9))
    names = [f"E{i}" for i in range(n)]
    rows = []
    for name in names:
        user = draw(st.one_of(st.none(), st.sampled_from(["u1", "u2", "u3", "u4", name.lower()])))
        parent = draw(st.one_of(st.none(), st.sampled_from(names + ["MISSING"])))
        rows.append((name, user, parent))
    return rows


@settings(max_examples=25, deadline=None)
@given(rows=graphs())
def test_walk_matches_brute_force_on_random_graphs(spark, rows):
    emp = _employees(spark, rows)
    subs, mgrs = brute_force(rows)
    assert {(r.employee, r.user) for r in hierarchy.subordinates(emp).collect()} == subs
    assert {(r.employee, r.user) for r in hierarchy.managers(emp).collect()} == mgrs


def brute_depth(rows):
    """(employee, root, depth, dangling, in_cycle) and cycle lengths by plain walking."""
    by_name = {n: r for n, _, r in rows}
    depth, cycles = {}, {}
    for start in by_name:
        seen, cur, steps = [start], start, 0
        while True:
            parent = by_name[cur]
            if parent is None:
                depth[start] = (cur, steps, False, False)
                break
            if parent not in by_name:
                depth[start] = (cur, steps, True, False)
                break
            steps += 1
            if parent in seen:
                depth[start] = (None, None, False, True)
                if parent == start:
                    cycles[start] = steps
                break
            seen.append(parent)
            cur = parent
    return depth, cycles


@st.composite
def long_graphs(draw):
    n = draw(st.integers(min_value=1, max_value=14))
    names = [f"E{i}" for i in range(n)]
    rows = []
    for i, name in enumerate(names):
        # Mostly point to the previous employee, so chains run longer than one round.
        if i > 0 and draw(st.booleans()):
            parent = names[i - 1]
        else:
            parent = draw(st.one_of(st.none(), st.sampled_from(names + ["MISSING"])))
        user = draw(st.one_of(st.none(), st.sampled_from(["u1", "u2", name.lower()])))
        rows.append((name, user, parent))
    return rows


@settings(max_examples=20, deadline=None)
@given(rows=long_graphs())
def test_depth_cycles_and_closures_on_long_chains(spark, rows):
    emp = _employees(spark, rows)
    depth, cycles = brute_depth(rows)
    got = {r.employee: (r.root, r.depth, r.dangling, r.in_cycle) for r in hierarchy.hierarchy_depth(emp).collect()}
    assert got == depth
    assert {r.employee: r.cycle_length for r in hierarchy.reporting_cycles(emp).collect()} == cycles
    subs, mgrs = brute_force(rows)
    assert {(r.employee, r.user) for r in hierarchy.subordinates(emp).collect()} == subs
    assert {(r.employee, r.user) for r in hierarchy.managers(emp).collect()} == mgrs
