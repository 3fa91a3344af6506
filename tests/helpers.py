import datetime as dt

from touchline.schema import LEAD_COLUMNS, LEAD_SCHEMA


def lead_row(**values):
    """A lead-table row with every column filled in; the values are made up for the tests."""
    base = {
        "PnM_Parameter": "lead_9000000001_web", "Date": dt.date(2024, 1, 10), "First_User_Campaign": "NA",
        "First_User_Campaign_ID": "", "Sessions": 1, "Source_Medium": "google / cpc", "Session_Campaign": "NA",
        "Session_Campaign_ID": "", "Engaged_Sessions": 0, "Keyword": "kw", "Operating_System": "iOS",
        "Mobile": "9000000001", "Final_Source": "NA", "Final_Source_Campaign_ID": "", "Status": "Open",
        "Shifting_Type": "Intracity", "Month": 1, "Year": 2024,
    }
    base.update(values)
    if "Date" in values and "Month" not in values:
        base["Month"] = values["Date"].month
        base["Year"] = values["Date"].year
    return tuple(base[c] for c in LEAD_COLUMNS)


def leads_frame(spark, rows):
    return spark.createDataFrame([lead_row(**r) for r in rows], LEAD_SCHEMA)
