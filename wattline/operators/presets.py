"""Ready-made feature specs of the household study.

Each spec has an era up to 1999 and one from 2000, when the questionnaire
changed. Terms are search terms over question texts (spaces match one or more
of the previous character; matching ignores case, brackets, slashes and
spaces). Transform texts are Spark SQL over the term columns.
"""

from __future__ import annotations

from wattline.operators.features import FeatureSpec, SpecEra

OLD_ERA = (1994, 1999)
NEW_ERA = (2000, 2014)

# Appliances of the study, as feature names and as the run-together names that
# the questionnaire from 2000 uses in its question texts.
APPLIANCES = [
    ("fridge_freezer", "fridge freezer", "fridgefreezer"),
    ("geyser", "geyser", "geyser"),
    ("heater", "heater", "heater"),
    ("hotplate", "hotplate", "hotplate"),
    ("iron", "iron", "iron"),
    ("kettle", "kettle", "kettle"),
    ("microwave", "microwave", "microwave"),
    ("3_plate", "3 plate", "3plate"),
    ("4_plate", "4 plate", "4plate"),
    ("tv", "tv", "tv"),
    ("washing_machine", "washing machine", "washingmachine"),
]
# Counted as owned, without netting broken ones, from 2000.
NOT_NETTED = ("fridge_freezer", "tv")
# Appliances whose usage frequency is asked from 2000 (no fridge or TV).
USAGE_APPLIANCES = [a for a in APPLIANCES if a[0] not in ("fridge_freezer", "tv")]

# Usage frequency codes.
USAGE_CODES = {0: "never", 1: "monthly", 2: "weekly", 3: "daily"}

# Monthly income bands in Rand after deflation, closed on the left.
INCOME_BINS = [0, 1800, 3200, 7800, 11600, 19116, 24500, 65600, 500000]
INCOME_LABELS = [
    "R0-R1799", "R1800-R3199", "R3200-R7799", "R7800-R11599", "R11600-R19115",
    "R19116-R24499", "R24500-R65499", "+R65500",
]
# Dwelling floor-area bands in square metres, closed on the right.
FLOOR_AREA_BINS = [0, 50, 80, 150, 250, 500]
FLOOR_AREA_LABELS = ["0-50", "50-80", "80-150", "150-250", "250-500"]

# Main water source codes 1 to 4.
WATER_CODES = {
    1: "nearby river/dam/borehole", 2: "block/street taps", 3: "tap in yard", 4: "tap inside house",
}
# Roof and wall material codes 1 to 11.
MATERIAL_CODES = {
    1: "IBR/Corr.Iron/Zinc", 2: "Thatch/Grass", 3: "Wood/Masonite board", 4: "Brick",
    5: "Blocks", 6: "Plaster", 7: "Concrete", 8: "Tiles", 9: "Plastic", 10: "Asbestos",
    11: "Daub/Mud/Clay",
}


def _q(name: str) -> str:
    return f"`{name}`"


def appliances() -> FeatureSpec:
    """Appliance counts; from 2000 owned minus broken, except fridge-freezers and TVs."""
    feats = [a[0] for a in APPLIANCES]
    old = SpecEra(OLD_ERA, [a[1] for a in APPLIANCES], {f: _q(t) for f, t, _ in APPLIANCES})
    new_terms, new_tf = [], {}
    for f, _, run in APPLIANCES:
        number = f"{run}Number"
        new_terms.append(number)
        if f in NOT_NETTED:
            new_tf[f] = _q(number)
        else:
            broken = f"{run}Broken"
            new_terms.append(broken)
            new_tf[f] = f"{_q(number)} - {_q(broken)}"
    return FeatureSpec("appliance", feats, [old, SpecEra(NEW_ERA, new_terms, new_tf)], single_only=True)


def broken_appliances() -> FeatureSpec:
    """Broken appliance counts, asked from 2000."""
    tf = {f"{f}_broken": _q(f"{run}Broken") for f, _, run in APPLIANCES}
    era = SpecEra(NEW_ERA, [f"{run}Broken" for _, _, run in APPLIANCES], tf)
    return FeatureSpec("app_broken", list(tf), [era], single_only=True)


def usage() -> FeatureSpec:
    """Appliance usage frequency labels, asked from 2000."""
    runs = {"washingmachine": "washingMachine"}
    tf, rep = {}, {}
    for f, _, run in USAGE_APPLIANCES:
        term = f"{runs.get(run, run)}Usage"
        tf[f"{f}_use"] = _q(term)
        rep[f"{f}_use"] = USAGE_CODES
    era = SpecEra(NEW_ERA, [t.strip("`") for t in tf.values()], tf, replace=rep)
    return FeatureSpec("behaviour", list(tf), [era], single_only=True)


_HOUSEHOLD_FEATURES = ["monthly_income", "water_access", "roof_material", "wall_material", "cb_size", "floor_area"]
_BINS = {"monthly_income": INCOME_BINS, "floor_area": FLOOR_AREA_BINS}
_LABELS = {"monthly_income": INCOME_LABELS, "floor_area": FLOOR_AREA_LABELS}
_CUT = {"monthly_income": {"right": False, "include_lowest": True}}
_REPLACE = {"water_access": WATER_CODES, "roof_material": MATERIAL_CODES, "wall_material": MATERIAL_CODES}


def _household_transforms(old: bool, income: str) -> dict:
    return {
        "monthly_income": income,
        "water_access": "4 - `watersource`" if old else "`watersource`",
        "roof_material": "`roof` + 1" if old else "`roof`",
        "wall_material": "`wall` + 1" if old else "`wall`",
        "cb_size": "`main switch`",
        "floor_area": "`floor area`",
    }


def binned_household() -> FeatureSpec:
    """Income and floor-area bands, water access, roof, wall and breaker size, with district."""
    base = ["watersource", "roof", "wall", "main switch", "floor area"]
    old = SpecEra(
        OLD_ERA, ["income", *base], _household_transforms(True, "`income`"),
        bins=_BINS, labels=_LABELS, cut=_CUT, replace=_REPLACE, geo="District",
    )
    new = SpecEra(
        NEW_ERA, ["earn per month", *base], _household_transforms(False, "`earn per month`"),
        bins=_BINS, labels=_LABELS, cut=_CUT, replace=_REPLACE, geo="District",
    )
    return FeatureSpec("binned_base", _HOUSEHOLD_FEATURES, [old, new], single_only=True)


def _nz_sum(*names: str) -> str:
    return " + ".join(f"coalesce({_q(n)}, 0)" for n in names)


def demographics() -> FeatureSpec:
    """Unbinned household features, years electrified and head counts, with municipality.

    Head counts add null-as-zero answers. Terms such as ``males`` match several
    questions, whose columns are then named after the question texts; each sum
    also includes the term's own name for years in which it matches only one.
    """
    base = ["watersource", "roof", "wall", "main switch", "floor area"]
    adults = _nz_sum(
        "males aged 16 to 24", "females aged 16 to 24", "males aged 25 to 49",
        "females aged 25 to 49", "males aged 50 and over", "females aged 50 and over",
    )
    children = _nz_sum("males younger than 16", "females younger than 16")
    part_old = _nz_sum("part time", "head employed part time", "spouse employed part time")
    part_new = _nz_sum(
        "part time", "head employed part time", "spouse employed part time",
        "others over 16 employed part time",
    )
    unemp_old = _nz_sum("unemployed", "head unemployed", "spouse unemployed")
    unemp_new = _nz_sum("unemployed", "head unemployed", "spouse unemployed", "others over 16 unemployed")
    pension = _nz_sum(
        "pension", "head receives pension", "spouse receives pension", "others over 16 receive pension"
    )
    old_tf = _household_transforms(True, "`income`") | {
        "years_electrified": "`years`",
        "total_adults": adults, "total_children": children,
        "total_part_time": part_old, "total_unemployed": unemp_old,
    }
    new_income = "`earn per month` + coalesce(`money from small business`, 0) + coalesce(`external`, 0)"
    new_tf = _household_transforms(False, new_income) | {
        "years_electrified": "`years with electricity`",
        "total_adults": adults, "total_children": children,
        "total_part_time": part_new, "total_unemployed": unemp_new,
        "total_pensioners": pension,
    }
    old = SpecEra(
        OLD_ERA, ["income", *base, "years", "males", "part time", "unemployed"], old_tf,
        replace=_REPLACE, geo="Municipality",
    )
    new = SpecEra(
        NEW_ERA,
        ["earn per month", "external", "money from small business", *base,
         "years with electricity", "males", "part time", "unemployed", "pension"],
        new_tf, replace=_REPLACE, geo="Municipality",
    )
    feats = [*_HOUSEHOLD_FEATURES, "years_electrified", "total_adults", "total_children",
             "total_part_time", "total_unemployed", "total_pensioners"]
    return FeatureSpec("dist_base", feats, [old, new], single_only=False)


PRESETS = {
    "appliance": appliances,
    "app_broken": broken_appliances,
    "behaviour": usage,
    "binned_base": binned_household,
    "dist_base": demographics,
}
