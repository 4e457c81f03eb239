"""Window configuration shared by the streaming jobs and their replays."""

from dataclasses import dataclass

from streamgauge.functions.times import SECOND_MS
from streamgauge.operators.decoding import TimeSource


@dataclass(frozen=True)
class Windowing:
    """Epoch-aligned tumbling windows [start, end) on a single time source.

    A window closes for all devices at once when the watermark (maximum event time minus the delay) reaches
    its end. An out-of-order reading is late only if its window has already closed.
    """

    clock: TimeSource
    size_seconds: int
    delay_seconds: int = 0

    def __post_init__(self):
        if self.size_seconds <= 0 or self.delay_seconds < 0:
            raise ValueError(
                "the window size must be positive and the delay not negative"
            )

    @property
    def size_ms(self) -> int:
        return self.size_seconds * SECOND_MS

    @property
    def delay_ms(self) -> int:
        return self.delay_seconds * SECOND_MS


# Window settings for the two rollup jobs.
PAYLOAD_TIME = Windowing(TimeSource.PAYLOAD, size_seconds=10, delay_seconds=0)
RECORD_TIME = Windowing(TimeSource.RECORD, size_seconds=20, delay_seconds=5)
