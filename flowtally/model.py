"""Client and monitor value objects, for jobs that take a single monitor definition as arguments."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

SOURCE = "source"
SINK = "sink"
PRODUCER = "PRODUCER"
CONSUMER = "CONSUMER"

MONITORING_TOPIC = "_monitoring"
REPLICA_SUFFIX = ".replica"


class InvalidMonitor(ValueError):
    """Raised when a monitor definition is malformed, incomplete, or would make the monitor copy its own output."""


class Client(NamedTuple):
    """All producers, or all consumers, of one topic in one cluster."""

    cluster_id: str
    client_type: str
    topic: str

    @classmethod
    def parse(cls, key: str) -> Client:
        """Parse ``cluster:TYPE:topic``, or ``TYPE:topic`` for a client whose cluster is unknown."""
        match key.split(":"):
            case [cluster_id, client_type, topic]:
                return cls(cluster_id, client_type, topic)
            case [client_type, topic]:
                return cls("", client_type, topic)
        raise InvalidMonitor(
            f"client key {key!r} is neither cluster:TYPE:topic nor TYPE:topic"
        )


@dataclass(frozen=True)
class Monitor:
    """A named comparison of traffic between ``sources`` (expected) and ``sinks`` (actual).

    ``topic_map`` renames topics (non-transitively) so that both sides are counted under the same name.
    """

    name: str
    sources: Collection[Client]
    sinks: Collection[Client]
    topic_map: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.sources:
            raise InvalidMonitor(f"monitor {self.name!r} has no source")
        if not self.sinks:
            raise InvalidMonitor(f"monitor {self.name!r} has no sink")
        if any(
            client.cluster_id == self.name for client in (*self.sources, *self.sinks)
        ):
            raise InvalidMonitor(
                f"monitor {self.name!r} is named after a cluster that it selects"
            )
        for topic, target in self.topic_map.items():
            if not target:
                raise InvalidMonitor(
                    f"monitor {self.name!r} maps topic {topic!r} to nothing"
                )

    @classmethod
    def parse(cls, name: str, sources: str, sinks: str, mappings: str = "") -> Monitor:
        """Build a monitor from comma-separated client keys and ``from=to`` rules. Whitespace is not trimmed."""
        return cls(
            name, _parse_clients(sources), _parse_clients(sinks), _parse_rules(mappings)
        )


def _parse_clients(keys: str) -> tuple[Client, ...]:
    return tuple(Client.parse(key) for key in keys.split(",") if key)


def _parse_rules(rules: str) -> dict[str, str]:
    """Parse ``from=to`` rules, skipping those with an empty ``from`` and keeping the last rule per topic."""
    pairs = [f"{rule}=".split("=")[:2] for rule in rules.split(",")]
    incomplete = [topic for topic, target in pairs if topic and not target]
    if incomplete:
        raise InvalidMonitor(f"the mapping rules for {incomplete} have no target")
    return {topic: target for topic, target in pairs if topic}
