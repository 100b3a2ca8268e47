"""Portal export schema, column name mappings and null markers."""

# Maps the sixteen source fields to their CSV headers, in the portal's column order.
SOURCE_HEADERS = {
    "request_id": "Service Request Number",
    "created_date": "Created Date",
    "method_received": "Method Received",
    "status": "Status",
    "location": "Location",
    "x_value": "X_Value",
    "y_value": "Y_Value",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "point_wkt": "Latitude/Longitude",
    "zip_code": "ZIP Code",
    "council_district": "Council District",
    "police_precinct": "Police Precinct",
    "community_area": "Community Reporting Area",
    "violation_located_at": "Where is the Violation located?",
    "dumping_description": "Choose a description of the Dumping",
}
SOURCE_FIELDS = tuple(SOURCE_HEADERS)

# Some portals use longer headers for the two form questions; both variants are accepted.
LONG_HEADERS = {
    "violation_located_at": "Where is the Illegal Dumping Violation located?",
    "dumping_description": "Choose a description of the Illegal Dumping",
}

# Fields required to build a valid star schema.
REQUIRED_FIELDS = (
    "request_id",
    "created_date",
    "location",
    "latitude",
    "longitude",
    "zip_code",
    "council_district",
    "police_precinct",
    "violation_located_at",
    "dumping_description",
)
OPTIONAL_FIELDS = tuple(
    field for field in SOURCE_FIELDS if field not in REQUIRED_FIELDS
)

# Null markers written by spreadsheets and DataFrame libraries, matched against the whole field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Values treated as null even when surrounded by whitespace.
BLANK_VALUES = ("", "None", "nan")

UNKNOWN = "Unknown"

# Fields whose nulls are filled with UNKNOWN so they can be used as grouping and join keys.
LABEL_FIELDS = (
    "method_received",
    "status",
    "location",
    "police_precinct",
    "violation_located_at",
    "dumping_description",
)

# Output columns of the cleaning step.
CLEANED_COLUMNS = (
    "request_id",
    "created_ts",
    "method_received",
    "status",
    "location",
    "x_value",
    "y_value",
    "latitude",
    "longitude",
    "point_wkt",
    "zip_code",
    "council_district",
    "police_precinct",
    "violation_located_at",
    "dumping_description",
    "year",
    "month",
    "day",
    "weekday",
    "hour",
)

# Sort key that orders a request's updates by event time, regardless of when they were published.
CHANGE_ORDER = ("updated_at", "update_id")

# Maps star schema columns to the names that existing dashboard files expect.
DISPLAY_NAMES = {
    "request_id": "ServiceRequestNumber",
    "created_ts": "CreatedDateTime",
    "created_date": "CreatedDate",
    "method_received": "MethodReceived",
    "status": "Status",
    "police_precinct": "PolicePrecinct",
    "council_district": "CouncilDistrict",
    "zip_code": "ZIPCode",
    "violation_located_at": "ViolationLocatedAt",
    "dumping_description": "DumpingDescription",
    "location_key": "LocationKey",
    "category_key": "CategoryKey",
    "year": "Year",
    "month_number": "MonthNumber",
    "month_name": "MonthName",
    "day_of_week_number": "DayOfWeekNumber",
    "day_of_week_name": "DayOfWeekName",
    "week_of_year": "WeekOfYear",
    "location": "Location",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

# Maps dashboard model tables to the names that dashboard files expect.
MODEL_TABLE_NAMES = {
    "fact_keyed": "Fact",
    "dim_calendar": "Dim_Date",
    "dim_geography": "Dim_Geography",
    "dim_dump_type": "Dim_DumpType",
    "dim_dump_location": "Dim_DumpLocation",
    "dim_status_class": "Dim_Status",
    "dim_request_source": "Dim_RequestSource",
}

# Per-table overrides for dashboard column names. Other columns use their own name in title case.
MODEL_COLUMN_NAMES = {
    "fact_keyed": {"request_id": "ServiceRequestID", "created_date": "CreatedDateOnly"},
    "dim_calendar": {"calendar_date": "Date"},
    "dim_geography": {"zip_code": "ZIPCode"},
    "dim_dump_type": {"dump_type_key": "CategoryKey"},
    "dim_dump_location": {"dump_location_key": "CategoryKey"},
    "dim_request_source": {"source_name": "Source"},
}


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns required to build a valid model."""
