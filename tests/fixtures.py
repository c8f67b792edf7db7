"""Small hand-built governed tables, written as Parquet.

All people, places and amounts are made up for the tests.  Two shipyards each
have a head (Ines Brandt, Tor Lund); Mei Sato works in both, Ola Berg holds
two posts in one, and Raj Iyer one post.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from tablewarden.sources.catalog import SCHEMAS

KIEL, OSLO = ("Kiel Yard", 3), ("Oslo Yard", 5)
FOREMAN, WELDER, RIGGER, PAINTER = "Foreman", "Welder", "Rigger", "Painter"
CLERK, PORTER = "Clerk", "Porter"

BASE_GRANTS = [
    (10, "grant", "role_head", "hr", "usage", None),
    (20, "grant", "role_employee", "hr", "usage", None),
    (30, "grant", "role_head", "employees", "select", None),
    (40, "grant", "role_employee", "employees", "select", None),
    (50, "grant", "role_head", "employment", "select", None),
    (60, "grant", "role_employee", "employment", "select", None),
    (70, "grant", "role_head", "departments", "select", None),
    (80, "grant", "role_employee", "departments", "select", ["dept_name", "dept_no", "head_fio"]),
    (90, "grant", "role_head", "employment", "update", ["position", "descriptor"]),
    (100, "grant", "role_head", "auth_user", "select", None),
    (110, "grant", "role_employee", "auth_user", "select", None),
]


def base_tables() -> dict[str, list]:
    posts = [("Ines Brandt", KIEL, "0.80", FOREMAN, "Night shift"), ("Tor Lund", OSLO, "0.90", FOREMAN, "Dry dock"),
             ("Mei Sato", KIEL, "0.30", WELDER, "Hull"), ("Mei Sato", OSLO, "0.75", RIGGER, "Masts"),
             ("Raj Iyer", OSLO, "1.00", RIGGER, "Cranes"),
             ("Ola Berg", KIEL, "0.50", WELDER, "Pipes"), ("Ola Berg", KIEL, "0.25", PAINTER, "Deck")]
    return {
        "employees": [(fio,) for fio in dict.fromkeys(p[0] for p in posts)],
        "departments": [(*KIEL, "Ines Brandt", D("9.00"), D("410000.00"), D("2.50")),
                        (*OSLO, "Tor Lund", D("6.00"), D("385000.00"), D("3.00"))],
        "employment": [(n, fio, *yard, D(share), position, note)
                       for n, (fio, yard, share, position, note) in enumerate(posts, 1)],
        "auth_user": [("ines", "Ines Brandt"), ("tor", "Tor Lund"), ("mei", "Mei Sato"), ("raj", "Raj Iyer"),
                      ("ola", "Ola Berg")],
        "memberships": [("ines", "role_head"), ("tor", "role_head"), ("mei", "role_employee"),
                        ("raj", "role_employee"), ("ola", "role_employee")],
        "grants": list(BASE_GRANTS),
        "appointment_feed": [],
        "write_requests": [],
        "request_batches": [],
        "login_requests": [],
        "row_changes": [],
    }


def holdings_tables() -> dict[str, list]:
    """Three libraries: North and South have departments 1 to 3, East only number 2; seven people in all."""
    staff = [("North", 1, "Ada", "0.50", CLERK), ("North", 2, "Ben", "0.60", CLERK), ("North", 3, "Cleo", "0.70", CLERK),
             ("South", 1, "Dov", "0.80", CLERK), ("South", 2, "Eli", "0.90", PORTER), ("South", 3, "Fay", "1.00", PORTER),
             ("East", 2, "Gus", "0.40", CLERK)]
    return base_tables() | {
        "employees": [(fio,) for _, _, fio, _, _ in staff],
        "departments": [(name, no, fio, D("2.00"), D("90000.00"), D("1.00")) for name, no, fio, _, _ in staff],
        "employment": [(n, fio, name, no, D(share), position, "Reading room")
                       for n, (name, no, fio, share, position) in enumerate(staff, 1)],
        "auth_user": [("eli", "Eli")],
        "memberships": [("eli", "role_employee")],
    }


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def write_tables(spark, tables: dict[str, list], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="tw-fixture-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
