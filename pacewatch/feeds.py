"""Camera feed definitions and their watermark delays."""

from dataclasses import dataclass
from datetime import timedelta

TOPIC_PREFIX = "camera-events-"

# Allowed lateness per producer: how far a sighting may lag the feed's latest event time
# and still be paired. Unlisted feeds default to the maximum delay.
WATERMARK_DELAYS = {
    "A": timedelta(seconds=5),
    "B": timedelta(minutes=11),
    "C": timedelta(minutes=31),
}
MAX_WATERMARK_DELAY = max(WATERMARK_DELAYS.values())


@dataclass(frozen=True)
class Feed:
    """One producer's stream of sightings."""

    producer_id: str
    topic: str
    allowance: timedelta

    @classmethod
    def of_producer(cls, producer_id: str) -> "Feed":
        """Create a feed from its producer id."""
        watermark_delay = WATERMARK_DELAYS.get(producer_id, MAX_WATERMARK_DELAY)
        return cls(producer_id, TOPIC_PREFIX + producer_id, watermark_delay)

    @classmethod
    def of_topic(cls, topic: str) -> "Feed":
        """Create a feed from its topic name."""
        producer_id = topic.removeprefix(TOPIC_PREFIX)
        return cls(
            producer_id, topic, WATERMARK_DELAYS.get(producer_id, MAX_WATERMARK_DELAY)
        )


FEEDS = tuple(Feed.of_producer(producer_id) for producer_id in WATERMARK_DELAYS)
