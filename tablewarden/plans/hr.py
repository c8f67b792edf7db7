"""The HR example schema: keys, constraints, quota rule and principals."""

from __future__ import annotations

from decimal import Decimal

OWNER = "hr_admin"
ROLE_HEAD = "role_head"
ROLE_EMPLOYEE = "role_employee"
SCHEMA_OBJECT = "hr"
PUBLIC = "PUBLIC"

# Columns of each governed table, as used when a grant lists no columns.
TABLE_COLUMNS: dict[str, list[str]] = {
    "employees": ["fio"],
    "departments": ["dept_name", "dept_no", "head_fio", "positions_total", "wage_fund",
                    "positions_occupied"],
    "employment": ["fio", "dept_name", "dept_no", "share", "position", "descriptor"],
    "auth_user": ["login_name", "fio"],
}
TABLE_ACTIONS = ["select", "insert", "update", "delete"]

EMPLOYMENT_COLUMNS = TABLE_COLUMNS["employment"]
EMPLOYMENT_KEY = ["fio", "dept_no", "position"]
DEPARTMENT_KEY = ["dept_name", "dept_no"]

# Quota: the most a person may hold in total, by whether they head a department.
HEAD_SHARE_LIMIT = Decimal("1.00")
STAFF_SHARE_LIMIT = Decimal("1.50")

# Alternate unique keys: constraint name, table, key columns.
UNIQUE_KEYS = [
    ("departments_no_head", "departments", ["dept_no", "head_fio"]),
    ("departments_name_no", "departments", ["dept_name", "dept_no"]),
    ("auth_user_fio", "auth_user", ["fio"]),
]

# References: constraint name, child table, child columns, parent table, parent columns.
FOREIGN_KEYS = [
    ("employment_person", "employment", ["fio"], "employees", ["fio"]),
    ("employment_department", "employment", ["dept_name", "dept_no"], "departments",
     ["dept_name", "dept_no"]),
    ("department_head", "departments", ["head_fio"], "employees", ["fio"]),
    ("login_person", "auth_user", ["fio"], "employees", ["fio"]),
]

# Candidate keys tested before a key change: table and key columns.
KEY_CANDIDATES = [
    ("employment", ["fio", "dept_no", "position"]),
    ("employment", ["fio", "dept_name", "dept_no", "position"]),
    ("employment", ["fio", "position"]),
    ("departments", ["dept_name"]),
    ("departments", ["dept_name", "dept_no"]),
]

# Positions cycled by the bulk staff generator, in the order i mod 3 = 0, 1, 2.
BULK_POSITIONS = ("Surveyor", "Technician", "Planner")
