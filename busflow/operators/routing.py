"""Routing: envelopes -> tagged, typed rows for one table per tag.

A route set is configuration: a handful of rows naming an event name, a tag,
a destination table and its fields. It is read once on the driver (with a
hard size limit) and compiled into column expressions, so routing each
message is a map lookup inside whole-stage codegen: no join, no shuffle.

Rules:

* a route matches when ``event_name`` is a string equal to the route's name
  (case and spaces matter); NULL or non-string names match nothing;
* ``route_events`` keeps only the lowest-position match (first match wins);
  ``fan_out_events`` emits one row per matching route;
* tags and destination tables must map one to one;
* a matched payload is converted to its route's fields (``conform_rows``);
  failures carry an error kind and are quarantined, never silently dropped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busflow.functions.literals import conform_udf, from_wire, supported

# A route set is configuration, not data; refuse anything that is not.
MAX_ROUTES = 10_000


@dataclass(frozen=True)
class Route:
    event_name: str
    tag: str
    table: str
    fields: tuple[tuple[str, str, bool], ...]
    position: int = 1
    route_id: int | None = None
    # Optional per-route rewrite of the payload text before conversion.
    preprocess: Callable[[Column], Column] | None = field(default=None, compare=False)

    def field_types(self) -> list[tuple[str, T.DataType, bool]]:
        return [(name, T.DataType.fromDDL(ddl), bool(required)) for name, ddl, required in self.fields]


@dataclass(frozen=True)
class RouteSet:
    name: str
    routes: tuple[Route, ...]
    # Whether top-level payload keys that a destination lacks are left out instead of failing the message.
    ignore_unknown: bool = False

    def __post_init__(self):
        object.__setattr__(self, "routes", tuple(sorted(self.routes, key=lambda r: r.position)))

    @property
    def tags(self) -> list[str]:
        seen: list[str] = []
        for r in self.routes:
            if r.tag not in seen:
                seen.append(r.tag)
        return seen

    def problem(self) -> str | None:
        """``tag_on_two_tables``, ``table_with_two_tags`` or None."""
        tables_of: dict[str, set[str]] = {}
        tags_of: dict[str, set[str]] = {}
        for r in self.routes:
            tables_of.setdefault(r.tag, set()).add(r.table)
            tags_of.setdefault(r.table, set()).add(r.tag)
        if any(len(v) > 1 for v in tables_of.values()):
            return "tag_on_two_tables"
        if any(len(v) > 1 for v in tags_of.values()):
            return "table_with_two_tags"
        return None

    def validate(self) -> RouteSet:
        """Refuse a set a router must not start with."""
        if not self.routes:
            raise ValueError(f"route set {self.name!r} has no routes")
        problem = self.problem()
        if problem:
            raise ValueError(f"route set {self.name!r} is invalid: {problem}")
        for r in self.routes:
            for name, dtype, _ in r.field_types():
                if not supported(dtype):
                    raise ValueError(f"route {r.tag!r}: field {name!r} has unsupported type {dtype}")
        self.union_schema()
        return self

    def table_of(self, tag: str) -> str:
        return next(r.table for r in self.routes if r.tag == tag)

    def union_schema(self) -> T.StructType:
        """All destination fields, in order of first appearance; a name must keep one type."""
        out: dict[str, T.DataType] = {}
        for r in self.routes:
            for name, dtype, _ in r.field_types():
                if name in out and out[name] != dtype:
                    raise ValueError(f"field {name!r} has two types in route set {self.name!r}")
                out.setdefault(name, dtype)
        return T.StructType([T.StructField(n, t) for n, t in out.items()])

    def schema_of(self, tag: str) -> T.StructType:
        route = next(r for r in self.routes if r.tag == tag)
        return T.StructType([T.StructField(n, t) for n, t, _ in route.field_types()])


def load_route_set(route_specs: DataFrame, name: str) -> RouteSet:
    """Read one route set from a ``route_specs`` table (configuration, size-checked)."""
    rows = (route_specs.where(F.col("route_set") == F.lit(name))
            .select("route_id", "position", "event_name", "tag", "table_name", "fields")
            .limit(MAX_ROUTES + 1).collect())
    if len(rows) > MAX_ROUTES:
        raise ValueError(f"route set {name!r} has more than {MAX_ROUTES} routes")
    routes = [Route(event_name=r.event_name, tag=r.tag, table=r.table_name,
                    fields=tuple((f.name, f.type, bool(f.required)) for f in (r.fields or [])),
                    position=int(r.position), route_id=int(r.route_id))
              for r in rows]
    return RouteSet(name, tuple(routes))


def validate_route_specs(route_specs: DataFrame) -> DataFrame:
    """One row per route set: routes, the one-to-one problem if any, valid."""
    pairs = route_specs.select("route_set", "tag", "table_name")
    tag_tables = (pairs.groupBy("route_set", "tag")
                  .agg(F.count_distinct("table_name").alias("n"))
                  .groupBy("route_set").agg((F.max("n") > 1).alias("tag_on_two")))
    table_tags = (pairs.groupBy("route_set", "table_name")
                  .agg(F.count_distinct("tag").alias("n"))
                  .groupBy("route_set").agg((F.max("n") > 1).alias("table_with_two")))
    counts = pairs.groupBy("route_set").agg(F.count(F.lit(1)).alias("routes"))
    problem = (F.when(F.col("tag_on_two"), F.lit("tag_on_two_tables"))
               .when(F.col("table_with_two"), F.lit("table_with_two_tags")))
    return (counts.join(tag_tables, "route_set").join(table_tags, "route_set")
            .select("route_set", "routes", problem.alias("problem"))
            .withColumn("valid", F.col("problem").isNull()))


# ---------------------------------------------------------------- matching

def _match_map(routes: RouteSet) -> Column:
    """event_name -> array<struct<route_key, tag, position>> sorted by position."""
    by_name: dict[str, list[tuple[int, Route]]] = {}
    for i, r in enumerate(routes.routes):
        by_name.setdefault(r.event_name, []).append((i, r))
    keys, values = [], []
    for name, matches in by_name.items():
        keys.append(F.lit(name))
        values.append(F.array(*[F.struct(F.lit(i).alias("route_key"), F.lit(r.tag).alias("tag"),
                                          F.lit(r.position).alias("position"))
                                for i, r in matches]))
    return F.map_from_arrays(F.array(*keys), F.array(*values))


def matches_of(routes: RouteSet, event_name: Column) -> Column:
    """Array of the routes matching an event name, lowest position first; NULL if none."""
    return F.try_element_at(_match_map(routes), event_name)


def match_routes(envelopes: DataFrame, routes: RouteSet, fan_out: bool = False) -> DataFrame:
    """Keep valid envelopes that match a route; add ``matches`` (first match
    only, or all matches with ``fan_out``)."""
    m = matches_of(routes, F.col("event_name"))
    if not fan_out:
        m = F.slice(m, 1, 1)
    return envelopes.where(F.col("error").isNull()).withColumn("matches", m) \
                    .where(F.col("matches").isNotNull())


def route_events(envelopes: DataFrame, routes: RouteSet) -> DataFrame:
    """Tag each valid envelope with its first matching route; drop the rest.

    Adds ``route_key``, ``tag``, ``position``; the payload stays unparsed.
    """
    first = F.element_at(F.col("matches"), 1)
    return (match_routes(envelopes, routes)
            .select("*", first["route_key"].alias("route_key"), first["tag"].alias("tag"),
                    first["position"].alias("position"))
            .drop("matches"))


def fan_out_events(envelopes: DataFrame, routes: RouteSet) -> DataFrame:
    """One row per valid envelope and matching route (``route_key, tag, position``)."""
    return (match_routes(envelopes, routes, fan_out=True)
            .select("*", F.explode("matches").alias("_route"))
            .select("*", F.col("_route.route_key").alias("route_key"),
                    F.col("_route.tag").alias("tag"), F.col("_route.position").alias("position"))
            .drop("_route", "matches"))


def filter_events(envelopes: DataFrame, event_name: str) -> DataFrame:
    """Keep valid envelopes whose event name equals ``event_name`` exactly."""
    return envelopes.where(F.col("error").isNull() & (F.col("event_name") == F.lit(event_name)))


def tag_events(envelopes: DataFrame, event_name: str, tag: str) -> DataFrame:
    """``filter_events`` plus a ``tag`` column (the tag need not equal the name)."""
    return filter_events(envelopes, event_name).withColumn("tag", F.lit(tag))


def split_by_tag(df: DataFrame, tags: list[str]) -> dict[str, DataFrame]:
    """One sub-DataFrame per declared tag."""
    return {t: df.where(F.col("tag") == F.lit(t)) for t in tags}


# ---------------------------------------------------------------- conversion

def _preprocessed_payload(routes: RouteSet, first_key: Column) -> Column:
    payload = F.col("payload")
    hooks = [(i, r.preprocess) for i, r in enumerate(routes.routes) if r.preprocess is not None]
    if not hooks:
        return payload
    expr = None
    for i, hook in hooks:
        cond = first_key == F.lit(i)
        expr = F.when(cond, hook(payload)) if expr is None else expr.when(cond, hook(payload))
    return expr.otherwise(payload)


def conform_matches(matched: DataFrame, routes: RouteSet) -> DataFrame:
    """Convert each matched payload to the fields of its matching routes.

    Input: ``match_routes`` output (``matches``, ``payload_state``, ``payload``).
    Adds ``conform_error`` and ``error_tag`` (first failing route, NULL on
    success) and ``conformed``: one struct per match with ``tag`` and the
    route set's union fields (NULL outside the route's own fields).

    A payload is parsed once for all its routes. Only where routes that share
    an event name rewrite the payload first is it parsed for each of them.
    """
    names = Counter(r.event_name for r in routes.routes)
    turns = max((n for name, n in names.items()
                 if any(r.preprocess for r in routes.routes if r.event_name == name)), default=1)
    if turns == 1:
        return _conform(matched, routes)
    turns = max(names.values())
    out = matched.withColumn("_all", F.col("matches"))
    for k in range(turns):
        out = (_conform(out.withColumn("matches", F.slice("_all", k + 1, 1)), routes)
               .withColumnsRenamed({"conform_error": f"_error_{k}", "error_tag": f"_tag_{k}", "conformed": f"_rows_{k}"}))
    failed = [(F.col(f"_error_{k}").isNotNull(), k) for k in range(turns)]
    error_tag = reduce(lambda expr, turn: expr.when(turn[0], F.col(f"_tag_{turn[1]}")), failed[1:],
                       F.when(failed[0][0], F.col("_tag_0")))
    error = F.coalesce(*[f"_error_{k}" for k in range(turns)])
    return (out.withColumn("matches", F.col("_all")).withColumn("conform_error", error)
            .withColumn("error_tag", error_tag)
            .withColumn("conformed", F.when(error.isNull(), F.concat(*[f"_rows_{k}" for k in range(turns)])))
            .drop("_all", *[f"_{part}_{k}" for part in ("error", "tag", "rows") for k in range(turns)]))


def _conform(matched: DataFrame, routes: RouteSet) -> DataFrame:
    """``conform_matches`` with the payload as the first match wants it."""
    union = routes.union_schema()
    tags = F.array(*[F.lit(r.tag) for r in routes.routes])
    keys = F.transform(F.col("matches"), lambda m: m["route_key"])
    udf = conform_udf({i: r.field_types() for i, r in enumerate(routes.routes)}, union, routes.ignore_unknown)
    payload = _preprocessed_payload(routes, F.get(keys, F.lit(0)))
    out = matched.withColumn("_conf", udf(keys, F.col("payload_state"), payload))
    conformed = F.zip_with("matches", "_conf.rows", lambda m, row: F.struct(
        m["tag"].alias("tag"), m["position"].alias("position"),
        *[from_wire(row[f.name], f.dataType).alias(f.name) for f in union.fields]))
    return (out.withColumn("conform_error", F.col("_conf.error"))
               .withColumn("error_tag", F.try_element_at(tags, F.col("_conf.error_key") + 1))
               .withColumn("conformed", conformed)
               .drop("_conf"))


def routed_rows(conformed: DataFrame, keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Explode successful conversions into ``tag, <keep>, <union fields>`` rows."""
    element = conformed.schema["conformed"].dataType.elementType
    fields = [f.name for f in element.fields if f.name not in ("tag", "position")]
    return (conformed.where(F.col("conform_error").isNull())
            .select(*keep, F.explode("conformed").alias("_r"))
            .select(F.col("_r.tag").alias("tag"), *keep, *[F.col("_r")[f].alias(f) for f in fields]))


def routes_from_specs(specs: list[dict], name: str = "inline") -> RouteSet:
    """Build a route set from plain dictionaries (for code-defined routers)."""
    routes = [Route(event_name=s["event_name"], tag=s["tag"], table=s["table"],
                    fields=tuple(tuple(f) for f in s["fields"]), position=s.get("position", i + 1),
                    preprocess=s.get("preprocess"))
              for i, s in enumerate(specs)]
    return RouteSet(name, tuple(routes))
