"""Study constants, kept in one place so callers can override them."""

from __future__ import annotations

from dataclasses import dataclass, field


# Consumer price index by study year, base December 2016 = 1.
PRICE_INDEX = {
    1994: 0.265, 1995: 0.288, 1996: 0.309, 1997: 0.336, 1998: 0.359,
    1999: 0.377, 2000: 0.398, 2001: 0.420, 2002: 0.459, 2003: 0.485,
    2004: 0.492, 2005: 0.509, 2006: 0.532, 2007: 0.570, 2008: 0.636,
    2009: 0.678, 2010: 0.707, 2011: 0.742, 2012: 0.784, 2013: 0.829,
    2014: 0.880,
}

# Channel unit codes of the channel catalogue.
UNIT_CODES = {1: "V", 2: "A", 3: "Hz", 4: "kVA", 5: "kW"}

# Datatype codes of the question catalogue, in ascending code order.
DATATYPES = {1: "blob", 2: "char", 3: "num"}


@dataclass(frozen=True)
class StudyConfig:
    """Constants of the metering study; every operator takes one."""

    first_year: int = 1994
    last_year: int = 2015
    units: tuple = ("A", "V", "Hz", "kVA", "kW")
    summed_units: tuple = ("kW", "kVA")
    # Up to this study year loggers share a voltage channel between current
    # channels; later meters give every circuit its own V, A, kVA, kW block.
    last_shared_voltage_year: int = 2009
    # Channel id offsets of a later meter block, relative to its V channel.
    current_offset: int = 1
    kva_offset: int = 2
    kw_offset: int = 3
    voltage_unit_code: int = 1
    high_season_months: tuple = (5, 6, 7, 8)
    range_low: float = 0.0
    range_high: float = 1000.0
    domestic_questionnaire_below: int = 10
    excluded_survey: str = "Namibia"
    # From this year the questionnaire changed and specs use another variant.
    new_questionnaire_year: int = 2000
    price_index: dict = field(default_factory=lambda: dict(PRICE_INDEX))
    unit_codes: dict = field(default_factory=lambda: dict(UNIT_CODES))
    datatypes: dict = field(default_factory=lambda: dict(DATATYPES))


DEFAULT_CONFIG = StudyConfig()
