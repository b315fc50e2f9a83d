"""Input table schemas. All timestamps are local wall-clock values without a time zone."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# Request fields published by the open-data portal, in source order.
PORTAL_FIELDS: dict[str, DataType] = {
    "unique_key": LongType(),
    "created_date": TIMESTAMP,
    "closed_date": TIMESTAMP,
    "agency": TEXT,
    "agency_name": TEXT,
    "complaint_type": TEXT,
    "descriptor": TEXT,
    "location_type": TEXT,
    "incident_zip": TEXT,
    "incident_address": TEXT,
    "street_name": TEXT,
    "cross_street_1": TEXT,
    "cross_street_2": TEXT,
    "intersection_street_1": TEXT,
    "intersection_street_2": TEXT,
    "address_type": TEXT,
    "city": TEXT,
    "landmark": TEXT,
    "facility_type": TEXT,
    "status": TEXT,
    "due_date": TIMESTAMP,
    "resolution_description": TEXT,
    "resolution_action_updated_date": TIMESTAMP,
    "community_board": TEXT,
    "bbl": TEXT,
    "borough": TEXT,
    "x_coordinate_state_plane": LongType(),
    "y_coordinate_state_plane": LongType(),
    "open_data_channel_type": TEXT,
    "park_facility_name": TEXT,
    "park_borough": TEXT,
    "vehicle_type": TEXT,
    "taxi_company_borough": TEXT,
    "taxi_pick_up_location": TEXT,
    "bridge_highway_name": TEXT,
    "bridge_highway_direction": TEXT,
    "road_ramp": TEXT,
    "bridge_highway_segment": TEXT,
    "latitude": DoubleType(),
    "longitude": DoubleType(),
    "location": TEXT,
}

# The portal adds audit timestamps for when a row was first published and last updated.
REQUEST_FIELDS: dict[str, DataType] = {
    **PORTAL_FIELDS,
    "created_at": TIMESTAMP,
    "updated_at": TIMESTAMP,
}


def _build_schema(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


REQUESTS_SCHEMA = _build_schema(REQUEST_FIELDS)

UPDATES_SCHEMA = _build_schema(
    {"update_id": LongType(), "received_at": TIMESTAMP, **REQUEST_FIELDS}
)

DOWNLOADS_SCHEMA = _build_schema(
    {
        "extract_id": LongType(),
        "file_name": TEXT,
        "landed_at": TIMESTAMP,
        "http_status": IntegerType(),
        "body": TEXT,
    }
)
