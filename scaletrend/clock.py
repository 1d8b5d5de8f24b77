"""A job's reference time, passed in explicitly so that runs are reproducible."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Self
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Clock:
    """A point in time and the IANA time zone that defines calendar day boundaries."""

    now: datetime
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError(
                f"the clock needs a time with a UTC offset, got {self.now.isoformat()}"
            )

    @classmethod
    def current(cls, zone: str = "UTC") -> Self:
        return cls(datetime.now(UTC), zone)

    @property
    def today(self) -> date:
        return self.now.astimezone(ZoneInfo(self.zone)).date()
