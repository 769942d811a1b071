"""One declared spec per source table: columns, types, keys, references, rules.

Every other schema in the package (envelope images, lake tables, checks) is
derived from these specs; nothing is inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = "string"
D4 = "decimal(19,4)"
D8 = "decimal(19,8)"
TS = "timestamp"
BOOL = "boolean"

TOPIC_PREFIX = "opsdb.raw."
HEARTBEAT_PREFIX = "__heartbeat."

# Enum labels in their declared order.
ENUMS: dict[str, list[str]] = {
    "unit_status": ["ready", "engaged", "damaged", "destroyed", "retreat"],
    "domain_type": ["land", "sea", "air", "space", "cyber"],
    "alert_status": ["active", "resolved", "acknowledged", "dismissed"],
    "ew_effect": ["jammed", "spoofed", "disabled", "ddos"],
    "weather_type": ["rain", "fog", "storm", "solar_flare"],
    "engagement_result": ["destroyed", "damaged", "escaped", "missed"],
    "threat_level": ["low", "medium", "high", "critical"],
    "iff_status": ["friend", "foe", "neutral", "unknown"],
    "user_role": ["commander", "analyst", "operator"],
}

# Free-text columns with a conventional vocabulary; classification is ranked low to high.
TERRAIN_TYPES = ["mountain", "desert", "urban", "forest", "swamp"]
CLASSIFICATIONS = ["unclassified", "confidential", "secret", "top_secret"]
SENSOR_STATUSES = ["active", "inactive", "degraded"]
TARGET_TYPES = ["missile", "aircraft", "tank", "ship", "drone"]
TARGET_INTENTS = ["attack", "recon", "retreat", "unknown"]
ROE_RULES = ["no_collateral", "restrict_airspace", "engage_foe_only", "minimize_civilian_risk"]
COMMAND_ACTIONS = ["Engage target", "Hold position", "Retreat", "Recon area"]


def spark_type(name: str) -> T.DataType:
    """The Spark type of a type name used in the specs (no session needed)."""
    simple = {"string": T.StringType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
              "double": T.DoubleType(), "int": T.IntegerType(), "bigint": T.LongType(), "date": T.DateType()}
    if name in simple:
        return simple[name]
    if name.startswith("decimal(") and name.endswith(")"):
        p, sc = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(sc))
    raise ValueError(f"unknown type {name}")


@dataclass(frozen=True)
class Range:
    """A designed range of a measure; ``None`` bounds are open."""

    column: str
    low: str | None = None
    high: str | None = None
    low_open: bool = False
    high_open: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: list[tuple[str, str]]
    time_column: str | None = None
    unique: list[str] = field(default_factory=list)
    references: list[tuple[str, str]] = field(default_factory=list)
    enums: dict[str, str] = field(default_factory=dict)
    vocab: dict[str, list[str]] = field(default_factory=dict)
    # Further vocabularies that only the silver layer enforces, and columns it only puts in lower case.
    silver_vocab: dict[str, list[str]] = field(default_factory=dict)
    silver_labels: list[str] = field(default_factory=list)
    ranges: list[Range] = field(default_factory=list)
    downstream_drop: list[str] = field(default_factory=list)
    dimension: bool = False

    @property
    def all_columns(self) -> list[tuple[str, str]]:
        return [("id", STRING), *self.columns, ("ingest_timestamp", TS), ("src", STRING)]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.all_columns]

    @property
    def downstream_columns(self) -> list[tuple[str, str]]:
        return [(c, t) for c, t in self.all_columns if c not in self.downstream_drop]

    def spark_schema(self, downstream: bool = False) -> T.StructType:
        cols = self.downstream_columns if downstream else self.all_columns
        return T.StructType([T.StructField(c, spark_type(t), True) for c, t in cols])

    def text_schema(self) -> T.StructType:
        """Every declared field as text: how values sit inside a change image."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c, _ in self.all_columns])

    def ddl(self, downstream: bool = False) -> str:
        cols = self.downstream_columns if downstream else self.all_columns
        return ", ".join(f"`{c}` {t.upper()}" for c, t in cols)


def _lat(col: str) -> Range:
    return Range(col, "-90", "90")


def _lon(col: str) -> Range:
    return Range(col, "-180", "180")


TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "regions",
            [("region_name", STRING), ("terrain_type", STRING), ("infrastructure_level", D4), ("area_sqkm", D4),
             ("lat_center", D8), ("lon_center", D8), ("classification", STRING)],
            vocab={"terrain_type": TERRAIN_TYPES, "classification": CLASSIFICATIONS},
            ranges=[Range("infrastructure_level", "0", "1"), Range("area_sqkm", "0", None, low_open=True),
                    _lat("lat_center"), _lon("lon_center")],
            dimension=True,
        ),
        TableSpec(
            "targets",
            [("target_id", STRING), ("target_type", STRING), ("domain", STRING), ("estimated_intent", STRING),
             ("threat_level", STRING), ("iff_status", STRING), ("classification", STRING)],
            unique=["target_id"],
            enums={"domain": "domain_type", "threat_level": "threat_level", "iff_status": "iff_status"},
            vocab={"classification": CLASSIFICATIONS},
            silver_vocab={"target_type": TARGET_TYPES, "estimated_intent": TARGET_INTENTS},
            dimension=True,
        ),
        TableSpec(
            "users",
            [("username", STRING), ("role", STRING), ("classification", STRING)],
            unique=["username"],
            enums={"role": "user_role"},
            vocab={"classification": CLASSIFICATIONS},
            dimension=True,
        ),
        TableSpec(
            "units",
            [("name", STRING), ("domain", STRING), ("unit_type", STRING), ("status", STRING), ("classification", STRING)],
            enums={"domain": "domain_type", "status": "unit_status"},
            vocab={"classification": CLASSIFICATIONS},
            dimension=True,
        ),
        TableSpec(
            "weapons",
            [("unit_id", STRING), ("name", STRING), ("type", STRING), ("effective_domain", STRING), ("range_km", D4),
             ("hit_probability", D4), ("speed_kmh", D4)],
            references=[("unit_id", "units")],
            enums={"effective_domain": "domain_type"},
            ranges=[Range("hit_probability", "0", "1"), Range("range_km", "0", None, low_open=True)],
            silver_labels=["type"],
            dimension=True,
        ),
        TableSpec(
            "sensors",
            [("unit_id", STRING), ("sensor_type", STRING), ("range_km", D4), ("status", STRING)],
            references=[("unit_id", "units")],
            silver_vocab={"status": SENSOR_STATUSES},
            silver_labels=["sensor_type"],
            dimension=True,
        ),
        TableSpec(
            "detections",
            [("sensor_id", STRING), ("target_id", STRING), ("target_domain", STRING), ("region_id", STRING),
             ("lat", D8), ("lon", D8), ("altitude_depth", D4), ("speed_kmh", D4), ("heading_deg", D4),
             ("confidence", D4), ("iff_status", STRING), ("threat_level", STRING), ("event_time", TS)],
            time_column="event_time",
            references=[("sensor_id", "sensors"), ("target_id", "targets"), ("region_id", "regions")],
            enums={"target_domain": "domain_type", "iff_status": "iff_status", "threat_level": "threat_level"},
            ranges=[Range("confidence", "0", "1"), _lat("lat"), _lon("lon")],
        ),
        TableSpec(
            "weather_events",
            [("region_id", STRING), ("type", STRING), ("intensity", D4), ("wind_speed_kmh", D4),
             ("precipitation_mm", D4), ("event_time", TS)],
            time_column="event_time",
            references=[("region_id", "regions")],
            enums={"type": "weather_type"},
            ranges=[Range("intensity", "0", "1"), Range("precipitation_mm", "0", None)],
        ),
        TableSpec(
            "unit_status_updates",
            [("unit_id", STRING), ("region_id", STRING), ("lat", D8), ("lon", D8), ("health_percent", D4),
             ("max_range_km", D4), ("status", STRING), ("event_time", TS)],
            time_column="event_time",
            references=[("unit_id", "units"), ("region_id", "regions")],
            enums={"status": "unit_status"},
            ranges=[Range("health_percent", "0", "100"), _lat("lat"), _lon("lon"),
                    Range("max_range_km", "0", None, low_open=True)],
        ),
        TableSpec(
            "supply_status",
            [("unit_id", STRING), ("region_id", STRING), ("supply_level", D4), ("event_time", TS)],
            time_column="event_time",
            references=[("unit_id", "units"), ("region_id", "regions")],
            ranges=[Range("supply_level", "0", "100")],
        ),
        TableSpec(
            "cyber_ew_events",
            [("source_id", STRING), ("track_id", STRING), ("target_sensor_id", STRING), ("effect", STRING),
             ("impact_domain", STRING), ("level", STRING), ("event_time", TS)],
            time_column="event_time",
            references=[("source_id", "units"), ("target_sensor_id", "sensors")],
            enums={"effect": "ew_effect", "impact_domain": "domain_type", "level": "threat_level"},
            downstream_drop=["track_id"],
        ),
        TableSpec(
            "engagement_events",
            [("attacker_id", STRING), ("target_id", STRING), ("weapon_id", STRING), ("hit", BOOL), ("result", STRING),
             ("roe_compliant", BOOL), ("event_time", TS)],
            time_column="event_time",
            references=[("attacker_id", "units"), ("target_id", "targets"), ("weapon_id", "weapons")],
            enums={"result": "engagement_result"},
        ),
        TableSpec(
            "roe_updates",
            [("rules", STRING), ("event_time", TS)],
            time_column="event_time",
            dimension=True,
        ),
        TableSpec(
            "alerts",
            [("detection_id", STRING), ("status", STRING), ("msg", STRING), ("threat_level", STRING),
             ("created_at", TS)],
            time_column="created_at",
            references=[("detection_id", "detections")],
            enums={"status": "alert_status", "threat_level": "threat_level"},
            dimension=True,
        ),
        TableSpec(
            "commands",
            [("alert_id", STRING), ("unit_id", STRING), ("user_id", STRING), ("action", STRING), ("event_time", TS)],
            time_column="event_time",
            references=[("alert_id", "alerts"), ("unit_id", "units"), ("user_id", "users")],
            dimension=True,
        ),
    ]
}

SOURCE_TABLES: list[str] = list(TABLES)

# Child column -> parent table, for every declared foreign key, in declaration order.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    (child, col, parent) for child, spec in TABLES.items() for col, parent in spec.references
]


def topic_of(table: str) -> str:
    return TOPIC_PREFIX + table


def spec(table: str) -> TableSpec:
    return TABLES[table]
