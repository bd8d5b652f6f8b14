"""Column groups and the declared schemas of the input tables."""

COUNTRY_KEY = ("country",)
LOCATION_KEY = ("country", "province")
LOCATION_DATE_KEY = (*LOCATION_KEY, "date")

# Cumulative totals reported by the source. COUNT_COLUMNS adds the derived active count.
REPORTED_COLUMNS = ("confirmed", "deaths", "recovered")
COUNT_COLUMNS = (*REPORTED_COLUMNS, "active")

# Maps each cumulative column to its daily change column.
CHANGE_COLUMNS = {
    "confirmed": "new_cases",
    "deaths": "new_deaths",
    "recovered": "new_recovered",
}

TYPED_COLUMNS = ("province", "country", "date", *REPORTED_COLUMNS)
CLEAN_COLUMNS = (*TYPED_COLUMNS, "active")
TYPED_SCHEMA = "province string, country string, date date, confirmed bigint, deaths bigint, recovered bigint"

TABLE_SCHEMAS = {
    "case_reports": (
        "province string, country string, lat double, lon double, report_date string, "
        "confirmed bigint, deaths bigint, recovered double"
    ),
    "case_updates": (
        "update_id bigint, issued_at timestamp_ntz, province string, country string, "
        "report_date string, confirmed bigint, deaths bigint, recovered double"
    ),
    "case_files": "file_id bigint, file_name string, csv_text string",
    "chart_payloads": "payload_id bigint, chart string, json_text string",
    "country_population": (
        "country string, population bigint, yearly_change string, net_change bigint, "
        "density bigint, land_area bigint, migrants bigint, fertility_rate string, "
        "median_age string, urban_share string, world_share string"
    ),
    "population_overrides": "country string, population bigint",
    "past_epidemics": (
        "epidemic string, start_year int, end_year int, confirmed bigint, deaths bigint"
    ),
}
