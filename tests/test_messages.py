"""Log messages as JSON text: good ones round-trip, bad ones are set aside."""
from aerogauge.sources.messages import decode_messages, encode_messages
from tests.helpers import envelope, envelopes


def test_good_messages_survive_unchanged(spark):
    log = envelopes(spark, [
        envelope(1, station=' "quoted" \\ Sōnapuri\n', city="", state=None, avg_value="9" * 50_000),
        envelope(2, raw_row=None, event_time=None), envelope(3, source=None, schema_version=None),
    ])
    decoded = decode_messages(encode_messages(log))
    assert decoded.where("bad_text is not null").count() == 0
    assert sorted(map(tuple, decoded.select(*log.columns).collect())) == sorted(map(tuple, log.collect()))
