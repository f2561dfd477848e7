"""Generate small input tables rich in edge cases: ties, nulls, duplicates, boundary values and cycles.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
from datetime import datetime, timedelta
from random import Random

from flowtally.schemas import CLIENT_COLUMNS, RECORD_FIELDS
from tests.helpers import at

MONITORS = [
    "m1",
    "M1",
    "m2",
    "m3",
    "m4",
    "birch",
    "é",
    "￿",
    "\U0001f600",
    "",
    "lonely",
    "a/b=c",
]
TOPICS = [
    "t",
    "T",
    "t ",
    "",
    "t.replica",
    "t.replica.replica",
    "u:v",
    "é",
    "￿",
    "\U0001f600",
]
PRESET_CLIENTS = [
    ("alder", "PRODUCER", "checkout.orders"),
    ("birch", "PRODUCER", "checkout.orders.replica"),
    ("alder", "CONSUMER", "sensor.readings"),
    ("alder", "PRODUCER", "sensor.readings.a"),
    ("alder", "PRODUCER", "sensor.readings.b"),
]
INVALID_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{bad",
    b"a\xffb",
    b"[{}]",
    b"17",
    b"null",
    b'{"topic":"t"} {}',
    b'{"topic":5}',
    b'{"group_id":["g"]}',
    b'{"msg_count":"7"}',
    b'{"msg_count":2.5}',
    b'{"msg_count":9223372036854775808}',
]
TEXT_PAYLOADS = [
    None,
    b"",
    b"k",
    b"level=ERROR",
    b"level=error\n",
    b"a\xffb\xe2\x82",
    b"x" * 1000,
    b"\xff" * 400,
    b"y" * 1001,
]
MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    clients = PRESET_CLIENTS + [
        _random_client(rng, ["alder", "birch", "", "m4"]) for _ in range(30)
    ]
    log = _with_duplicates(rng, _generate_log(rng, clients))
    messages = _generate_messages(rng)
    return {
        "monitoring_log": log,
        "monitoring_envelopes": _with_duplicates(rng, _generate_envelopes(rng, log)),
        "topic_messages": _with_duplicates(rng, messages),
        "replica_messages": _with_duplicates(
            rng, _generate_replica_messages(rng, messages)
        ),
        "client_traffic": _with_duplicates(rng, _generate_traffic(rng)),
        "selections": _with_duplicates(rng, _generate_selections(rng, clients)),
        "topic_mappings": _generate_mappings(rng),
        "monitor_specs": _generate_specs(rng, clients),
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 10)
    return rng.sample(all_rows, len(all_rows))


def _random_client(rng: Random, clusters: list[str]) -> tuple[str, str, str]:
    client_type = rng.choice(["PRODUCER", "CONSUMER"] * 4 + ["", "ADMIN"])
    return rng.choice(clusters), client_type, rng.choice(TOPICS)


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp on or near a 15-minute boundary, usually on 13 or 14 March."""
    day = rng.choice([0, 1] * 6 + [-6, -5, -4, 2, 3])
    quarter_hour = rng.choice([0, 1, 2, 3, 4, 6, 8, 20, 92, 94, 95])
    return (
        at(days=day, minutes=15 * quarter_hour)
        + rng.choice([0, 0, 0, 1, -1, 30_000_000, 1_999]) * MICROSECOND
    )


def _generate_log(rng: Random, clients: list[tuple]) -> list[dict]:
    reports = []
    for _ in range(1200):
        report = dict(zip(CLIENT_COLUMNS, rng.choice(clients + clients[:1] * 12)))
        report["ts"] = _random_timestamp(rng)
        report["msg_count"] = rng.choice([None, 0, 1, 1, 2, 3, 100, -2, 2**33])
        for name in (
            "record_key",
            "cluster_name",
            "client_id",
            "group_id",
            "session_id",
        ):
            report[name] = rng.choice([None, "", "17", "17", 'q"\\\n集'])
        reports.append(report)
    reports += rng.choices(reports, k=100)
    rows = []
    for record_id, report in zip(rng.sample(range(-500, 5000), len(reports)), reports):
        deadline = report["ts"].replace(minute=0, second=0, microsecond=0) + timedelta(
            minutes=70
        )
        arrival_times = [report["ts"]] * 5 + [
            deadline,
            deadline - MICROSECOND,
            _random_timestamp(rng),
        ]
        rows.append(
            {**report, "record_id": record_id, "arrived_at": rng.choice(arrival_times)}
        )
    return rows


def _assign_offsets(rng: Random, rows: list[dict]) -> list[dict]:
    offsets = rng.sample(range(2**40, 2**40 + len(rows) * 5 // 4), len(rows))
    return [
        {"partition_no": rng.choice([0, 0, 0, 7]), **row, "log_offset": offset}
        for row, offset in zip(rows, offsets)
    ]


def _generate_envelopes(rng: Random, log: list[dict]) -> list[dict]:
    payloads = INVALID_PAYLOADS * 2 + [b"{}", b' {"topic" : null}\n']
    for row in log[:300]:
        fields = [(name, row[name]) for name in RECORD_FIELDS if rng.random() < 0.95]
        fields += rng.choice(
            [[], [("note", "}{, ")], [("tags", {"topic": [1, {"msg_count": "x"}]})]]
        )
        text = json.dumps(
            dict(rng.sample(fields, len(fields))), ensure_ascii=rng.random() < 0.5
        )
        payloads.append(text.encode())
    topics = rng.choices(["_monitoring", "_Monitoring"], [15, 1], k=len(payloads))
    rows = [
        {
            "topic": topic,
            "ts": _random_timestamp(rng),
            "msg_key": rng.choice(TEXT_PAYLOADS),
            "payload": payload,
        }
        for topic, payload in zip(topics, payloads)
    ]
    return _assign_offsets(rng, rows)


def _generate_messages(rng: Random) -> list[dict]:
    rows = [
        {
            "topic": rng.choice(
                [
                    "sensor.readings",
                    "checkout.orders",
                    "checkout.orders",
                    "",
                    "unmirrored",
                ]
            ),
            "ts": at(minutes=rng.choice([0, 60, 61]))
            - rng.choice([0, 1]) * MICROSECOND,
            "msg_key": rng.choice(TEXT_PAYLOADS[:3]),
            "payload": rng.choice(TEXT_PAYLOADS),
        }
        for _ in range(500)
    ]
    return _assign_offsets(rng, rows)


def _generate_replica_messages(rng: Random, messages: list[dict]) -> list[dict]:
    replicated = rng.choices(messages, k=400) + _generate_messages(rng)[:40]
    rows = [
        {
            **row,
            "topic": row["topic"]
            + ("" if row["topic"] == "unmirrored" else ".replica"),
        }
        for row in replicated
    ]
    return _assign_offsets(rng, [*rows, {**messages[0], "topic": "never.sent.replica"}])


def _generate_traffic(rng: Random) -> list[dict]:
    rows = []
    for _ in range(800):
        window_start = at(15 * rng.choice([0, 1, 2, 50, 100, 400]))
        rows.append(
            {
                "cluster_id": rng.choice(["alder", "alder", ""]),
                "client_type": rng.choice(["PRODUCER", "CONSUMER"] * 5 + ["ADMIN"]),
                "topic": rng.choice(["t"] * 60 + TOPICS),
                "partition_no": rng.choice([0] * 8 + [1, 2]),
                "log_offset": rng.randrange(-5, 120),
                "ts": window_start + rng.choice([0, 14_999_999]) * MICROSECOND,
                "seen_at": window_start
                + rng.choice([0, 20_000_000, 614_999_999, 615_000_000, 10**10])
                * MICROSECOND,
                "client_id": rng.choice([None, "", "i"]),
                "group_id": rng.choice([None, "", "g", "G"]),
            }
        )
    return rows


def _generate_selections(rng: Random, clients: list[tuple]) -> list[tuple]:
    roles = ["source", "sink"] * 6 + ["Source"]
    rows = [
        (rng.choice(MONITORS), rng.choice(roles), *rng.choice(clients))
        for _ in range(30)
    ]
    rows += [
        (
            rng.choice(MONITORS[:6]),
            rng.choice(roles),
            *_random_client(rng, MONITORS[:6]),
        )
        for _ in range(60)
    ]
    rows += [
        ("hot", "source", *clients[0]),
        ("hot", "sink", *clients[1]),
        ("hot", "sink", *clients[2]),
    ]
    rows += [
        ("both", "source", *clients[3]),
        ("both", "sink", *clients[3]),
        ("no role", "", *clients[4]),
    ]
    for step in range(5):
        rows.append(
            (
                f"ring{step}",
                "source",
                f"ring{(step + 1) % 5}",
                "PRODUCER",
                clients[0][2],
            )
        )
        rows.append((f"hop{step}", "source", "far", "PRODUCER", f"{step}"))
        rows.append((f"hop{step}", "sink", "far", "PRODUCER", f"{step + 1}"))
    return [*rows, ("ring0", "source", *clients[0]), ("hop4", "sink", *clients[0])]


def _generate_mappings(rng: Random) -> list[tuple]:
    rules = [
        (rng.choice(MONITORS), rng.choice(TOPICS), rng.choice(TOPICS))
        for _ in range(90)
    ]
    rules += [("chain", f"{step}", f"{step + 1}") for step in range(9)]
    return [
        (rule_id, *rule)
        for rule_id, rule in zip(rng.sample(range(-50, 500), len(rules)), rules)
    ]


def _generate_specs(rng: Random, clients: list[tuple]) -> list[tuple]:
    client_keys = [":".join(client) for client in clients] * 2 + [
        "",
        "PRODUCER:t",
        "CONSUMER:",
        "t",
        "a:b:c:d",
        "::",
    ]
    rules = [f"{a}={b}" for a in TOPICS for b in ("t", "x", "y=z")] + [
        "",
        "t",
        "t=",
        "t==x",
        "=",
    ]

    def random_csv_list(entries: list[str]) -> str | None:
        if rng.random() < 0.08:
            return None
        return ",".join(rng.choices(entries, k=rng.choice([0, 1, 2, 3, 3, 5])))

    definitions = [
        (
            random_csv_list(client_keys),
            random_csv_list(client_keys),
            random_csv_list(rules),
        )
        for _ in range(25)
    ]
    launches = [(rng.choice(MONITORS), *rng.choice(definitions)) for _ in range(50)]
    launches += [
        ("often", *rng.choice([*definitions[:2], (None, None, None), ("", None, None)]))
        for _ in range(30)
    ]
    spec_ids = rng.sample(range(-20, 300), len(launches))
    return [
        (spec_id, _random_timestamp(rng), *launch)
        for spec_id, launch in zip(spec_ids, launches)
    ]
