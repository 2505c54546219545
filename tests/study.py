"""A small made-up study, whose results can be worked out by hand.

Year 1998 has one household (channel 101, answer 1) on the older questionnaire 3 with an
older meter. Year 2012 has channels 201 and 211 (answers 2 and 3, questionnaire 6) and 221
without an answer, each in a block of four channels of its own.
"""

import datetime as dt

from wattline.sources.tables import SCHEMAS

NUMBER, TEXT, LONG_TEXT = 3, 2, 1
# questionnaire: question, datatype, the answers of its respondents in order.
QUESTIONS = {
    3: [
        ("Household income", NUMBER, [1000.0]), ("Geyser", NUMBER, [1.0]), ("TV", NUMBER, [2.0]),
        ("Water source", NUMBER, [1.0]), ("Roof", NUMBER, [2.0]), ("Wall (outer)", NUMBER, [3.0]),
        ("Main switch", NUMBER, [20.0]), ("Floor area (m²)", NUMBER, [60.0]), ("Years", NUMBER, [5.0]),
        ("Males aged 16 to 24", NUMBER, [2.0]), ("Females aged 16 to 24", NUMBER, [1.0]), ("Dwelling type", TEXT, ["Hostel"]),
    ],
    6: [
        ("Earn per month", NUMBER, [9000.0, float("nan")]), ("Geyser (Number)", NUMBER, [2.0, None]), ("Geyser / Broken", NUMBER, [1.0, None]),
        ("TV Number", NUMBER, [1.0, 3.0]), ("Geyser usage", NUMBER, [3.0, 9.0]), ("Water source", NUMBER, [4.0, None]),
        ("Roof", NUMBER, [1.0, None]), ("Wall", NUMBER, [5.0, None]), ("Main switch", NUMBER, [60.0, None]),
        ("Floor area of dwelling", NUMBER, [100.0, None]), ("Males aged 16 to 24", NUMBER, [1.0, 1.0]),
        ("Females aged 16 to 24", NUMBER, [2.0, None]), ("Head unemployed", NUMBER, [1.0, None]), ("Head receives pension", NUMBER, [1.0, None]),
        ("Dwelling type", TEXT, [" Formal \n House ", "  "]), ("Remarks", LONG_TEXT, ["a \"quoted\", line\nand more ", None]),
    ],
    11: [("Business income", NUMBER, [])],
}
ANSWERS = {3: [1], 6: [2, 3], 11: []}
# (channel, unit, year, recorder, value by hour of 1 February); blocks read V, A, kVA, kW.
OLD = [(100, "V", 1998, "OLD1", {0: 200.0, 1: 200.0}), (101, "A", 1998, "OLD1", {0: 10.0, 1: 5.0})]
KW = {200: {0: 1.0, 1: 10.0, 2: 2.0, 3: 5000.0}, 210: {0: 3.0, 2: 4.0}, 220: {0: 2.0}}
SQUARE = lambda low: [[{"x": float(x), "y": float(y)} for x, y in [(low, low), (low + 2, low), (low + 2, low + 2), (low, low + 2), (low, low)]]]


def readings():
    blocks = [
        (first + place, unit, 2012, f"NEW{first}", {h: kw if unit == "kW" else 1.0 for h, kw in hours.items()})
        for first, hours in KW.items() for place, unit in enumerate(["V", "A", "kVA", "kW"])
    ]
    for channel, unit, year, recorder, hours in OLD + blocks:
        for hour, value in hours.items():
            yield (recorder, channel, dt.datetime(year, 2, 1, hour, 5), value, "Y", unit, year, "f.csv", dt.datetime(year, 3, 1))


def tables():
    questions, wide = [], {NUMBER: {}, TEXT: {}, LONG_TEXT: {}}
    for form, asked in QUESTIONS.items():
        numbers = dict.fromkeys(wide, 0)
        for place, (text, kind, given) in enumerate(asked):
            numbers[kind] += 1
            questions.append((100 * form + place, form, text, kind, numbers[kind], None))
            for answer, value in zip(ANSWERS[form], given):
                wide[kind].setdefault(answer, {})[numbers[kind]] = value
    channels = [(100, "OLD1", 1, "M12", 1, "Y", None), (101, "OLD1", 2, "M12", 2, "Y", None)]
    channels += [(first + i, f"NEW{first}", i + 1, "NX4", unit, "Y", None) for first in KW for i, unit in enumerate([1, 2, 4, 5])]
    yield "meter_readings", list(readings()), SCHEMAS["meter_readings"]
    yield "meter_channels", channels, SCHEMAS["meter_channels"]
    yield "study_groups", [(1, 1, "Domestic", "Metro LR", 1998, "x", "Alpha"), (2, 1, "Domestic", None, 2012, "y", "Beta")], SCHEMAS["study_groups"]
    yield "site_points", [(1, "g1", "Alpha", 1998, 1.0, 1.0), (2, "g2", "Beta", 2012, 1.5, 0.5)], SCHEMAS["site_points"]
    yield "municipal_bounds", [("GT", "M1", "D1", SQUARE(0)), ("NW", "M2", "D2", SQUARE(4))], SCHEMAS["municipal_bounds"]
    links = [(1, 101, 0, 0), (2, 201, 0, 0), (2, 211, 0, 0), (2, 221, 0, 0), (0, 101, 1, 0), (0, 201, 2, 0), (0, 211, 3, 0), (0, 211, 3, 0)]
    yield "channel_links", links, SCHEMAS["channel_links"]
    yield "recorder_installs", [(2, "NEW200"), (2, "NEW200")], SCHEMAS["recorder_installs"]
    yield "survey_questions", questions, SCHEMAS["survey_questions"]
    yield "respondents", [(a, form) for form, answers in ANSWERS.items() for a in answers], SCHEMAS["respondents"]
    for name, kind, cell in (("answer_numbers", NUMBER, "double"), ("answer_texts", TEXT, "string"), ("answer_blobs", LONG_TEXT, "string")):
        columns = range(1, max(n for row in wide[kind].values() for n in row) + 1)
        rows = [(answer, *(row.get(n) for n in columns)) for answer, row in wide[kind].items()]
        yield name, rows, ", ".join(["answer_id bigint", *(f"col_{n} {cell}" for n in columns)])


def write(spark, folder):
    for name, rows, schema in tables():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
