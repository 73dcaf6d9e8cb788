"""Settings of one warehouse: who the in-house producer is and the calendar span."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """``in_house`` is compared exactly (case and spaces count) with the
    producer column. Month ids count from January of ``first_year``; never
    change it for an existing fact table."""

    in_house: str = "Molino Dorado"
    first_year: int = 2017
    last_year: int = 2021

    def month_id(self, year: int, month_num: int) -> int:
        return (year - self.first_year) * 12 + month_num

    def in_calendar(self, year: int) -> bool:
        return self.first_year <= year <= self.last_year


DEFAULT_SETTINGS = Settings()
