"""Entitlements: grants, row policies and the views built on them.

A row policy is a semi-join against an entitlement DataFrame.  For one
principal the entitlement is tiny (their own person key and the
departments they head), so it is resolved first: the person key becomes a
literal filter that reaches the Parquet scan, and the headed departments a
size-checked broadcast.  For all logins at once (the visibility matrix) the
policies become equi-joins on the policy keys instead.

Policies read the unfiltered tables, and the policies that apply to a
principal are OR-ed: deny by default, any applicable policy admits, the
owner sees everything.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import busy_left_join, semi_join, sized_broadcast
from ..plans.hr import (DEPARTMENT_KEY, EMPLOYMENT_COLUMNS, EMPLOYMENT_KEY, OWNER, PUBLIC,
                        ROLE_EMPLOYEE, ROLE_HEAD, SCHEMA_OBJECT, TABLE_ACTIONS, TABLE_COLUMNS)


class AccessDenied(PermissionError):
    """A principal asked for a table or column it holds no privilege on."""


# Most departments one head's policy is turned into a literal filter for;
# beyond it the policy stays a (size-checked) broadcast semi-join.
HEADED_LITERAL_LIMIT = 512


@dataclass(frozen=True)
class Principal:
    """A login resolved against the directory: its person key, roles and headed departments.

    ``headed`` lists the (dept_name, dept_no) the person heads, or is None
    when there are more than :data:`HEADED_LITERAL_LIMIT` of them.
    """

    login: str
    fio: str | None
    roles: frozenset[str]
    headed: tuple[tuple[str, int], ...] | None = ()

    @property
    def is_owner(self) -> bool:
        return self.login == OWNER

    @property
    def is_head(self) -> bool:
        return ROLE_HEAD in self.roles

    @property
    def is_employee(self) -> bool:
        return ROLE_EMPLOYEE in self.roles


def resolve_principal(auth_user: DataFrame, memberships: DataFrame, login: str,
                      departments: DataFrame | None = None) -> Principal:
    """Look up a login's person, roles and headed departments in one small query.

    All three are bounded: one directory row, a few roles, and the headed
    departments fetched up to one past the literal limit.
    """
    me = auth_user.where(F.col("login_name") == F.lit(login)).select("fio")
    parts = [me.select(F.lit("fio").alias("kind"), F.col("fio").alias("value"),
                       F.lit(None).cast("int").alias("no")),
             memberships.where(F.col("login_name") == F.lit(login)).select(
                 F.lit("role").alias("kind"), F.col("role").alias("value"), F.lit(None).cast("int").alias("no"))
             .distinct()]
    if departments is not None:
        parts.append(departments.join(me.select(F.col("fio").alias("head_fio")), "head_fio")
                     .select(F.lit("dept").alias("kind"), F.col("dept_name").alias("value"),
                             F.col("dept_no").alias("no")).distinct().limit(HEADED_LITERAL_LIMIT + 1))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    found = rows.collect()
    fios = [r["value"] for r in found if r["kind"] == "fio"]
    depts = tuple(sorted((r["value"], r["no"]) for r in found if r["kind"] == "dept"))
    headed = None if departments is None or len(depts) > HEADED_LITERAL_LIMIT else depts
    return Principal(login, fios[0] if fios else None,
                     frozenset(r["value"] for r in found if r["kind"] == "role"), headed)


def _headed_numbers(p: Principal) -> Column:
    """The headed department numbers alone: a key column of current appointments.

    Added as a redundant conjunct, it lets the optimizer push the policy
    below the aggregate that picks each key's current row and into the scan,
    which the (dept_name, dept_no) pairs cannot, dept_name not being a key.
    """
    nos = sorted({no for _, no in p.headed or ()})
    return F.col("dept_no").isin(*nos) if nos else F.lit(False)


def _headed_filter(p: Principal) -> Column:
    """A literal predicate on (dept_name, dept_no) for the principal's headed departments."""
    cond = F.lit(False)
    for name, no in p.headed or ():
        cond = cond | ((F.col("dept_name") == F.lit(name)) & (F.col("dept_no") == F.lit(no)))
    return _headed_numbers(p) & cond


def _nothing(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def _person_filter(fio: str | None, column: str = "fio") -> Column:
    return F.lit(False) if fio is None else (F.col(column) == F.lit(fio))


# ---------------------------------------------------------------------------
# Single-principal row policies
# ---------------------------------------------------------------------------

def headed_departments(departments: DataFrame, p: Principal) -> DataFrame:
    """Departments rows whose head is the principal's person (all six columns)."""
    if p.fio is None:
        return _nothing(departments)
    return departments.where(_person_filter(p.fio, "head_fio"))


def policy_dept_head(departments: DataFrame, p: Principal) -> DataFrame:
    return headed_departments(departments, p)


def _my_appointment_departments(employment: DataFrame, p: Principal) -> DataFrame:
    return (employment.where(_person_filter(p.fio)).select(*DEPARTMENT_KEY)
            .where(F.col("dept_name").isNotNull() & F.col("dept_no").isNotNull()).distinct())


def policy_dept_employee(departments: DataFrame, employment: DataFrame, p: Principal) -> DataFrame:
    """Departments in which the principal holds an appointment."""
    if p.fio is None:
        return _nothing(departments)
    mine = sized_broadcast(_my_appointment_departments(employment, p))
    return semi_join(departments, mine, DEPARTMENT_KEY)


def policy_employment_head(employment: DataFrame, departments: DataFrame, p: Principal) -> DataFrame:
    """Appointments in the departments the principal heads.

    With the headed departments resolved, the policy is a literal filter
    that reaches the Parquet scan; otherwise a broadcast semi-join.
    """
    if p.fio is None:
        return _nothing(employment)
    if p.headed is not None:
        return employment.where(_headed_filter(p))
    depts = sized_broadcast(headed_departments(departments, p).select(*DEPARTMENT_KEY).distinct())
    return semi_join(employment, depts, DEPARTMENT_KEY)


def policy_employment_self(employment: DataFrame, p: Principal) -> DataFrame:
    """The principal's own appointments; the person filter reaches the scan."""
    return employment.where(_person_filter(p.fio))


def policy_employees_self(employees: DataFrame, p: Principal) -> DataFrame:
    return employees.where(_person_filter(p.fio))


def policy_employees_head(employees: DataFrame, employment: DataFrame, departments: DataFrame,
                          p: Principal) -> DataFrame:
    """People appointed in the departments the principal heads."""
    staff = policy_employment_head(employment, departments, p).select("fio").distinct()
    return semi_join(employees, staff, ["fio"])


def _admit_any(df: DataFrame, predicates: Sequence[Column],
               semi: Sequence[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows of ``df`` admitted by any predicate or any semi-join spec.

    A lone semi-join stays a semi-join; otherwise each spec becomes a left
    join to its distinct keys carrying a flag, and the flags are OR-ed (an
    existence join), so no row is duplicated.
    """
    if not predicates and len(semi) == 1:
        keys_df, cols = semi[0]
        return semi_join(df, keys_df, cols)
    cond = F.lit(False)
    for pred in predicates:
        cond = cond | pred
    out = df
    for i, (keys_df, cols) in enumerate(semi):
        flag = f"_admit_{i}"
        out = out.join(keys_df.select(*cols).distinct().withColumn(flag, F.lit(True)), cols, "left")
        cond = cond | F.col(flag).isNotNull()
    return out.where(cond).select(*df.columns)


def visible_employment(employment: DataFrame, departments: DataFrame, p: Principal) -> DataFrame:
    """Appointments the principal may see under the combined policies."""
    if p.is_owner:
        return employment
    if p.fio is None or not (p.is_head or p.is_employee):
        return _nothing(employment)
    if p.is_head and not p.is_employee:
        return policy_employment_head(employment, departments, p)
    if p.is_employee and not p.is_head:
        return policy_employment_self(employment, p)
    if p.headed is not None:
        keys_only = _person_filter(p.fio) | _headed_numbers(p)
        return employment.where(keys_only & (_person_filter(p.fio) | _headed_filter(p)))
    depts = sized_broadcast(headed_departments(departments, p).select(*DEPARTMENT_KEY).distinct())
    return _admit_any(employment, [_person_filter(p.fio)], [(depts, DEPARTMENT_KEY)])


def visible_employees(employees: DataFrame, employment: DataFrame, departments: DataFrame,
                      p: Principal) -> DataFrame:
    if p.is_owner:
        return employees
    if p.fio is None or not (p.is_head or p.is_employee):
        return _nothing(employees)
    preds, semis = [], []
    if p.is_employee:
        preds.append(_person_filter(p.fio))
    if p.is_head:
        staff = policy_employment_head(employment, departments, p).select("fio").distinct()
        semis.append((staff, ["fio"]))
    if not semis:
        return employees.where(preds[0])
    return _admit_any(employees, preds, semis)


def visible_departments(departments: DataFrame, employment: DataFrame, p: Principal) -> DataFrame:
    if p.is_owner:
        return departments
    if p.fio is None or not (p.is_head or p.is_employee):
        return _nothing(departments)
    preds, semis = [], []
    if p.is_head:
        preds.append(_person_filter(p.fio, "head_fio"))
    if p.is_employee:
        semis.append((sized_broadcast(_my_appointment_departments(employment, p)), DEPARTMENT_KEY))
    if not semis:
        return departments.where(preds[0])
    return _admit_any(departments, preds, semis)


def visible_auth_user(auth_user: DataFrame, p: Principal) -> DataFrame:
    """The login table has no row policy: either role reads all of it."""
    if p.is_owner or p.is_head or p.is_employee:
        return auth_user
    return _nothing(auth_user)


# ---------------------------------------------------------------------------
# All logins at once
# ---------------------------------------------------------------------------

def login_roles(memberships: DataFrame) -> DataFrame:
    """One row per login with flags for the two policy-bearing roles."""
    return (memberships.groupBy("login_name")
            .agg(F.bool_or(F.col("role") == ROLE_HEAD).alias("is_head"),
                 F.bool_or(F.col("role") == ROLE_EMPLOYEE).alias("is_employee")))


def head_departments_by_login(departments: DataFrame, auth_user: DataFrame,
                              memberships: DataFrame) -> DataFrame:
    """(login_name, dept_name, dept_no) for every login in the head role.

    Bounded by the departments table: each department has one head and each
    person at most one login.
    """
    heads = (memberships.where(F.col("role") == ROLE_HEAD).select("login_name").distinct()
             .join(auth_user, "login_name"))
    return (departments.select(*DEPARTMENT_KEY, F.col("head_fio").alias("fio"))
            .join(heads, "fio").select("login_name", *DEPARTMENT_KEY).distinct())


def visibility_matrix(employment: DataFrame, departments: DataFrame, auth_user: DataFrame,
                      memberships: DataFrame) -> DataFrame:
    """(login_name, fio, dept_no, position) for every login and visible appointment.

    One pass over the appointments: a broadcast left join to the head of
    each department (the head-department map is bounded by the departments
    table; a department has one head and a person at most one login), and a
    shuffle left join on the person key to the employee login of the
    appointment's own person.  Each row then yields its head login and its
    own employee login, de-duplicated (a login that heads the department of
    its own appointment sees the row once); logins are gathered into small
    per-department and per-person sets first, so repeated department rows
    or a person with two logins never repeat an output row.
    """
    key = EMPLOYMENT_KEY
    head_depts = sized_broadcast(head_departments_by_login(departments, auth_user, memberships)
                                 .groupBy(*DEPARTMENT_KEY).agg(F.collect_set("login_name").alias("_heads")))
    roles = login_roles(memberships).where("is_employee").select("login_name")
    employee_logins = (auth_user.join(roles, "login_name").groupBy("fio")
                       .agg(F.collect_set("login_name").alias("_selves")))
    rows = (employment.select(*key, *DEPARTMENT_KEY).join(head_depts, DEPARTMENT_KEY, "left")
            .join(employee_logins, "fio", "left"))
    empty = F.array().cast("array<string>")
    logins = F.array_distinct(F.concat(F.coalesce(F.col("_heads"), empty), F.coalesce(F.col("_selves"), empty)))
    return rows.select(F.explode(logins).alias("login_name"), *key)


# ---------------------------------------------------------------------------
# Grants
# ---------------------------------------------------------------------------

def _table_columns_map() -> Column:
    pairs = []
    for table, cols in TABLE_COLUMNS.items():
        pairs += [F.lit(table), F.array(*[F.lit(c) for c in cols])]
    return F.create_map(*pairs)


def privilege_tuples(grants: DataFrame) -> DataFrame:
    """Grants and revokes resolved to the tuples each grantee keeps.

    Each statement covers (grantee, object, action, column) tuples: 'all'
    stands for the four table actions, no column list for every column, and
    the schema object carries only 'usage' with no column.  Per tuple the
    statement with the highest ``seq`` decides.
    """
    is_schema = F.col("object") == SCHEMA_OBJECT
    actions = (F.when(is_schema, F.array(F.lit("usage")))
               .when(F.col("action") == "all", F.array(*[F.lit(a) for a in TABLE_ACTIONS]))
               .when(F.col("action").isin(*TABLE_ACTIONS), F.array(F.col("action"))))
    columns = (F.when(is_schema, F.array(F.lit(None).cast("string")))
               .otherwise(F.coalesce(F.col("columns"), _table_columns_map()[F.col("object")])))
    known = is_schema | F.col("object").isin(*TABLE_COLUMNS)
    expanded = (grants.where(known)
                .select("seq", "effect", "grantee", "object",
                        F.explode(actions).alias("action"), F.explode_outer(columns).alias("column_name"))
                .where(~is_schema | (F.col("action") == "usage")))
    decided = (expanded.groupBy("grantee", "object", "action", "column_name")
               .agg(F.max_by("effect", "seq").alias("effect")))
    return decided.where(F.col("effect") == "grant").drop("effect")


def login_grantees(auth_user: DataFrame, memberships: DataFrame) -> DataFrame:
    """(login_name, grantee): everyone is PUBLIC, themself, and each of their roles.

    The owner holds every privilege by ownership and is left out.
    """
    logins = (auth_user.select("login_name").unionByName(memberships.select("login_name"))
              .where(F.col("login_name").isNotNull() & (F.col("login_name") != F.lit(OWNER))).distinct())
    implied = logins.select("login_name", F.explode(F.array(F.lit(PUBLIC), F.col("login_name")))
                            .alias("grantee"))
    roles = (memberships.where(F.col("login_name") != F.lit(OWNER))
             .select("login_name", F.col("role").alias("grantee")))
    return implied.unionByName(roles).distinct()


def effective_privileges(grants: DataFrame, auth_user: DataFrame, memberships: DataFrame) -> DataFrame:
    """(login_name, object, action, column_name) held by each login.

    The kept tuples are bounded by the grant list, so they are broadcast
    and joined to the login-grantee pairs on the grantee; the many logins
    sharing PUBLIC or a role never meet in one shuffle partition.
    """
    tuples = sized_broadcast(privilege_tuples(grants))
    return (login_grantees(auth_user, memberships).join(tuples, "grantee")
            .select("login_name", "object", "action", "column_name").distinct())


def with_actors(requests: DataFrame, grants: DataFrame, auth_user: DataFrame, memberships: DataFrame, row_id: str) -> DataFrame:
    """``requests`` with the person of their ``actor`` (``actor_fio``) and a summary of its privileges.

    Requests of an actor who made a large part of them all are dealt to
    several tasks by ``row_id``.
    """
    actors = (auth_user.select("login_name", F.col("fio").alias("actor_fio"))
              .join(privilege_summary(grants, auth_user, memberships), "login_name", "left").withColumnRenamed("login_name", "actor"))
    return busy_left_join(requests, actors, "actor", row_id)


def principal_privileges(grants: DataFrame, auth_user: DataFrame, memberships: DataFrame, login: str) -> DataFrame:
    """The effective privileges of one login.

    A login that neither ``auth_user`` nor ``memberships`` knows has none, not
    even those that everyone has.
    """
    known = auth_user.select("login_name").unionByName(memberships.select("login_name")).where(F.col("login_name") == login)
    pairs = (memberships.where(F.col("login_name") == F.lit(login))
             .select(F.col("role").alias("grantee"))
             .unionByName(grants.sparkSession.createDataFrame([(PUBLIC,), (login,)], "grantee STRING"))
             .distinct())
    return (F.broadcast(pairs).join(privilege_tuples(grants), "grantee")
            .select(F.lit(login).alias("login_name"), "object", "action", "column_name").distinct()
            .join(known.distinct(), "login_name", "left_semi"))


def readable_columns(grants: DataFrame, auth_user: DataFrame, memberships: DataFrame, login: str) -> DataFrame:
    """(table_name, column_name) a login may read: schema usage plus select.

    A login that neither ``auth_user`` nor ``memberships`` knows reads
    nothing, not even what everyone may read.
    """
    spark = grants.sparkSession
    if login == OWNER:
        rows = [(t, c) for t, cols in TABLE_COLUMNS.items() for c in cols]
        return spark.createDataFrame(rows, "table_name STRING, column_name STRING")
    privs = principal_privileges(grants, auth_user, memberships, login)
    usage = privs.where((F.col("object") == SCHEMA_OBJECT) & (F.col("action") == "usage")).select("login_name")
    return (privs.where((F.col("action") == "select") & F.col("object").isin(*TABLE_COLUMNS))
            .join(usage.distinct(), "login_name", "left_semi")
            .select(F.col("object").alias("table_name"), "column_name").distinct())


def select_readable(df: DataFrame, allowed: Iterable[str], requested: Sequence[str] | None = None,
                    table: str = "") -> DataFrame:
    """Project ``df`` to the columns the principal may read.

    With no column list the result holds the permitted columns (in table
    order); naming a denied column raises :class:`AccessDenied` rather than
    masking it.
    """
    allowed = set(allowed)
    if requested is None:
        cols = [c for c in df.columns if c in allowed]
        if not cols:
            raise AccessDenied(f"no readable column on {table}")
        return df.select(*cols)
    denied = [c for c in requested if c not in allowed]
    if denied:
        raise AccessDenied(f"permission denied for {table} columns {denied}")
    return df.select(*requested)


def privilege_summary(grants: DataFrame, auth_user: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per login: schema usage, insert and update columns and delete on employment.

    Summarised per grantee first (bounded by the grant list) and combined
    per login through the grantee pairs, so the per-column tuples are never
    materialised for every login.
    """
    tuples = privilege_tuples(grants)
    on_emp = F.col("object") == "employment"
    per_grantee = (tuples.groupBy("grantee").agg(
        F.bool_or((F.col("object") == SCHEMA_OBJECT) & (F.col("action") == "usage")).alias("usage"),
        F.collect_set(F.when(on_emp & (F.col("action") == "insert"), F.col("column_name"))).alias("ins"),
        F.collect_set(F.when(on_emp & (F.col("action") == "update"), F.col("column_name"))).alias("upd"),
        F.bool_or(on_emp & (F.col("action") == "delete")).alias("del")))
    return (login_grantees(auth_user, memberships).join(sized_broadcast(per_grantee), "grantee")
            .groupBy("login_name")
            .agg(F.bool_or("usage").alias("has_usage"),
                 F.array_distinct(F.flatten(F.collect_list("ins"))).alias("insert_columns"),
                 F.array_distinct(F.flatten(F.collect_list("upd"))).alias("update_columns"),
                 F.bool_or("del").alias("has_delete")))


def write_allowed(op: Column, set_columns: Column, actor: Column) -> Column:
    """Whether a request's actor (joined to :func:`privilege_summary`) may write."""
    all_cols = F.array(*[F.lit(c) for c in EMPLOYMENT_COLUMNS])
    needs_met = (F.when(op == "insert", F.size(F.array_except(all_cols, F.col("insert_columns"))) == 0)
                 .when(op == "delete", F.col("has_delete"))
                 .when(op == "update", set_columns.isNull() | (F.size(set_columns) == 0)
                       | (F.size(F.array_except(set_columns, F.col("update_columns"))) == 0))
                 .otherwise(F.lit(False)))
    return (actor == F.lit(OWNER)) | F.coalesce(F.col("has_usage") & needs_met, F.lit(False))


def column_write_check(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """(request_id, actor, op, allowed) for distinct requests.

    A many-to-one join of requests to per-login summaries; the requests of a
    login that makes a large part of them all are dealt to several tasks.
    """
    reqs = requests.dropDuplicates(["request_id"])
    joined = busy_left_join(reqs, summary.withColumnRenamed("login_name", "actor"), "actor", "request_id")
    return joined.select("request_id", "actor", "op",
                         write_allowed(F.col("op"), F.col("set_columns"), F.col("actor")).alias("allowed"))


def identity_lookup(requests: DataFrame, auth_user: DataFrame) -> DataFrame:
    """Resolve each distinct request's actor to a person; misses are 'unknown_user'."""
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", "actor")
    logins = auth_user.select(F.col("login_name").alias("actor"), "fio")
    return (reqs.join(logins, "actor", "left")
            .select("request_id", "actor", "fio",
                    F.when(F.col("fio").isNull(), F.lit("unknown_user")).alias("reason")))


def update_policy_check(requests: DataFrame, current: DataFrame, departments: DataFrame,
                        auth_user: DataFrame) -> DataFrame:
    """(request_id, actor, visible, check_ok) for update requests judged alone.

    ``visible``: the target row exists and lies in a department the actor
    heads (the policy's row filter).  ``check_ok``: the row with the named
    columns replaced still lies in such a department (the policy's check on
    the changed row); null when the target is not visible.
    """
    actors = auth_user.select(F.col("login_name").alias("actor"), F.col("fio").alias("_actor_fio"))
    target = current.select(*[F.col(c).alias(f"_t_{c}") for c in current.columns])
    heads = sized_broadcast(departments.select(*DEPARTMENT_KEY, "head_fio").distinct())
    old_heads = heads.select(F.col("dept_name").alias("_t_dept_name"), F.col("dept_no").alias("_t_dept_no"),
                             F.col("head_fio").alias("_old_head"))
    joined = (requests.join(actors, "actor", "left")
              .join(target, (F.col("target.fio") == F.col("_t_fio"))
                    & (F.col("target.dept_no") == F.col("_t_dept_no"))
                    & (F.col("target.position") == F.col("_t_position")), "left")
              .join(old_heads, ["_t_dept_name", "_t_dept_no"], "left"))

    def assigned(col: str) -> Column:
        named = F.coalesce(F.array_contains(F.col("set_columns"), col), F.lit(False))
        return F.when(named, F.col(f"new_row.{col}")).otherwise(F.col(f"_t_{col}"))

    visible = F.coalesce(F.col("_t_seq").isNotNull() & (F.col("_old_head") == F.col("_actor_fio")), F.lit(False))
    moved = (joined.withColumn("visible", visible)
             .withColumn("_n_dept_name", assigned("dept_name"))
             .withColumn("_n_dept_no", assigned("dept_no")))
    new_heads = heads.select(F.col("dept_name").alias("_n_dept_name"), F.col("dept_no").alias("_n_dept_no"),
                             F.col("head_fio").alias("_new_head"))
    checked = moved.join(new_heads, ["_n_dept_name", "_n_dept_no"], "left")
    ok = F.coalesce(F.col("_new_head") == F.col("_actor_fio"), F.lit(False))
    return checked.select("request_id", "actor", "visible",
                          F.when(F.col("visible"), ok).alias("check_ok"))
