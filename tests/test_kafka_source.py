"""Kafka reader options and starting offsets, checked without a broker."""

import json

from clicktally.sources.kafka import read_kafka_records, starting_offsets_json


class RecordingReader:
    """Stands in for a DataStreamReader and records the options it is given."""

    def __init__(self):
        self.fmt, self.options, self.loaded = None, {}, False

    def format(self, fmt):
        self.fmt = fmt
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        self.loaded = True
        return self


class FakeSession:
    def __init__(self):
        self.readStream = RecordingReader()
        self.read = RecordingReader()


def test_stream_reader_subscribes_to_all_topics_without_a_group():
    spark = FakeSession()
    read_kafka_records(spark, "b1:9092,b2:9092", ["web-clicks", "app-clicks"],
                       options={"maxOffsetsPerTrigger": "100000"})
    reader = spark.readStream
    assert reader.fmt == "kafka" and reader.loaded
    assert reader.options["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert reader.options["subscribe"] == "web-clicks,app-clicks"
    assert reader.options["startingOffsets"] == "earliest"
    assert reader.options["maxOffsetsPerTrigger"] == "100000"
    assert not any(k.startswith("kafka.group") for k in reader.options)
    assert not spark.read.loaded


def test_batch_reader_and_resume_offsets():
    spark = FakeSession()
    starts = starting_offsets_json([("web-clicks", 0, 2800840), ("web-clicks", 1, -1), ("app-clicks", 0, 17)])
    read_kafka_records(spark, "b1:9092", ["web-clicks", "app-clicks"], starting_offsets=starts, streaming=False)
    assert spark.read.loaded and not spark.readStream.loaded
    assert json.loads(spark.read.options["startingOffsets"]) == {
        "web-clicks": {"0": 2800840, "1": -1}, "app-clicks": {"0": 17},
    }
