import pytest

from flowtally import Client, InvalidMonitor, Monitor


@pytest.mark.parametrize(
    ("key", "client"),
    [
        ("c:PRODUCER:t", ("c", "PRODUCER", "t")),
        ("CONSUMER:t", ("", "CONSUMER", "t")),
        ("c:PRODUCER:", ("c", "PRODUCER", "")),
        (" c:producer:t ", (" c", "producer", "t ")),
    ],
)
def test_parses_client_keys_without_normalization(key, client):
    assert Client.parse(key) == client


@pytest.mark.parametrize(
    ("mappings", "topic_map"),
    [
        ("", {}),
        ("a=b,a=c", {"a": "c"}),
        ("a=b=c", {"a": "b"}),
        ("=b,,=,a=b", {"a": "b"}),
        ("a=b,b=c", {"a": "b", "b": "c"}),
    ],
)
def test_parses_topic_mappings(mappings, topic_map):
    assert (
        Monitor.parse("m", "c:PRODUCER:a,", ",c:CONSUMER:a", mappings).topic_map
        == topic_map
    )


@pytest.mark.parametrize(
    ("sources", "sinks", "mappings", "complaint"),
    [
        ("", "c:CONSUMER:a", "", "no source"),
        ("c:PRODUCER:a", ",", "", "no sink"),
        ("c:PRODUCER:a", "m:CONSUMER:a", "", "named after a cluster"),
        ("c:PRODUCER:a:x", "c:CONSUMER:a", "", "neither"),
        ("a", "c:CONSUMER:a", "", "neither"),
        ("c:PRODUCER:a", "c:CONSUMER:a", "a", "no target"),
        ("c:PRODUCER:a", "c:CONSUMER:a", "a=,a=b", "no target"),
    ],
)
def test_rejects_invalid_monitors(sources, sinks, mappings, complaint):
    with pytest.raises(InvalidMonitor, match=complaint):
        Monitor.parse("m", sources, sinks, mappings)
