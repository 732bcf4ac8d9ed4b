"""Fixed schemas of the lab tables.

Every reader in the library applies one of these instead of inferring a schema, so a
file with a missing or re-typed column fails loudly at the scan rather than deep inside
a job. Timestamps are zone-less wall-clock times (``TimestampNTZType``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "s": T.StringType(),
    "i": T.IntegerType(),
    "l": T.LongType(),
    "b": T.BooleanType(),
    "ts": T.TimestampNTZType(),
}


def _struct(*fields: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[code], True) for name, code in fields])


LIS_ORDERS = _struct(
    ("specimen_id", "s"), ("part_inst", "i"), ("stain_inst", "i"), ("stain_id", "s"), ("block_inst", "i"),
    ("ordered_at", "ts"), ("ordered_by", "s"), ("slide_count", "i"), ("status_id", "s"), ("status_date", "ts"),
    ("status_by", "s"), ("stain_label", "s"), ("department_id", "s"), ("log_comment", "s"),
    ("requestclass_id", "s"), ("sequence", "i"), ("engraver_label_type_id", "s"), ("outside_block_id", "s"),
    ("who_ordered", "s"), ("status_comment", "s"), ("unstain_used", "i"), ("polled_at", "ts"),
)
LIS_BLOCKS = _struct(
    ("specimen_id", "s"), ("accession_id", "s"), ("specimen_year", "i"), ("specimen_number", "i"),
    ("patient_id", "s"), ("last_name", "s"), ("first_name", "s"), ("middle_name", "s"), ("part_inst", "i"),
    ("part_label", "s"), ("part_type", "s"), ("part_description", "s"), ("service_at", "ts"),
    ("received_at", "ts"), ("protocol_id", "s"), ("part_sequence", "i"), ("part_comment", "s"),
    ("block_inst", "i"), ("block_label", "s"), ("pieces", "i"), ("department_id", "s"), ("request_class", "s"),
    ("block_comment", "s"), ("block_sequence", "i"),
)
ENGRAVER_FEED = _struct(
    ("seq", "l"), ("file_name", "s"), ("arrived_at", "ts"), ("block_id", "s"), ("accession_id", "s"),
    ("specimen_id", "s"), ("specimen_year", "i"), ("specimen_number", "i"), ("part_inst", "i"),
    ("block_inst", "i"), ("part_label", "s"), ("block_label", "s"), ("patient", "s"), ("hopper_id", "i"),
    ("workstation", "s"), ("template", "s"), ("engraved_by", "s"), ("engraved_stamp", "s"), ("part_type", "s"),
    ("part_description", "s"), ("service_at", "ts"), ("received_at", "ts"), ("protocol_id", "s"),
    ("block_sequence", "i"), ("part_sequence", "i"), ("part_comment", "s"), ("block_comment", "s"),
    ("pieces", "i"), ("department_id", "s"), ("request_class", "s"),
)
BENCH_EVENTS = _struct(
    ("seq", "l"), ("event_at", "ts"), ("kind", "s"), ("block_id", "s"), ("slide_id", "s"), ("to_print", "b"),
    ("username", "s"), ("station", "s"), ("queue_path", "s"),
)
SCAN_LOG = _struct(
    ("seq", "l"), ("event_at", "ts"), ("received_at", "ts"), ("station", "s"), ("barcode", "s"),
    ("queue_path", "s"), ("tray_mode", "s"), ("control", "s"),
)
TRACKED_BLOCKS = _struct(
    ("block_id", "s"), ("accession_id", "s"), ("specimen_id", "s"), ("specimen_year", "i"),
    ("specimen_number", "i"), ("part_inst", "i"), ("block_inst", "i"), ("part_label", "s"),
    ("block_label", "s"), ("patient", "s"), ("hopper_id", "i"), ("workstation", "s"), ("template", "s"),
    ("engraved_by", "s"), ("engraved_at", "ts"), ("last_engraved_at", "ts"), ("times_engraved", "i"),
    ("part_type", "s"), ("part_description", "s"), ("service_at", "ts"), ("received_at", "ts"),
    ("protocol_id", "s"), ("block_sequence", "i"), ("part_sequence", "i"), ("block_comment", "s"),
    ("pieces", "i"), ("department_id", "s"), ("request_class", "s"), ("status", "s"), ("embedded", "b"),
    ("embedded_at", "ts"), ("times_embedded", "i"), ("any_printed", "b"), ("slides_printed", "i"),
    ("first_printed_at", "ts"), ("last_printed_at", "ts"), ("audit", "s"), ("note", "s"),
)
TRACKED_SLIDES = _struct(
    ("slide_id", "s"), ("block_id", "s"), ("order_link", "s"), ("accession_id", "s"), ("specimen_id", "s"),
    ("part_inst", "i"), ("block_inst", "i"), ("stain_inst", "i"), ("slide_inst", "i"), ("slide_count", "i"),
    ("stain_id", "s"), ("part_label", "s"), ("block_label", "s"), ("ordered_at", "ts"), ("ordered_by", "s"),
    ("department_id", "s"), ("stain_label", "s"), ("patient", "s"), ("site", "s"), ("status", "s"),
    ("status_code", "s"), ("to_print", "b"), ("printed", "b"), ("printed_at", "ts"), ("printed_by", "s"),
    ("print_station", "s"), ("times_printed", "i"), ("distribution_id", "l"), ("sync_id", "l"),
    ("synced_at", "ts"), ("times_updated", "i"), ("audit", "s"), ("note", "s"),
)
TRAY_FILLINGS = _struct(
    ("distribution_id", "l"), ("tray", "s"), ("status", "s"), ("location_id", "s"), ("ready_at", "ts"),
    ("opened_by", "s"), ("open_station", "s"), ("located_by", "s"), ("location_station", "s"), ("audit", "s"),
)
ACTION_LOG = _struct(
    ("action_id", "l"), ("action", "s"), ("block_id", "s"), ("username", "s"), ("station", "s"),
    ("action_at", "ts"), ("slide_count", "i"),
)
LAB_STAFF = _struct(
    ("person_id", "s"), ("user_id", "s"), ("username", "s"), ("initials", "s"), ("role", "s"),
)
LAB_CODES = _struct(
    ("code_set", "s"), ("code", "s"), ("name", "s"), ("num_value", "i"), ("flag", "b"),
)
COURIER_LOCATIONS = _struct(
    ("location_id", "s"), ("abbreviation", "s"), ("sort_value", "i"), ("url_hash", "s"),
)

DEPARTMENT_LOCATIONS = _struct(("department_id", "s"), ("location_id", "s"))

TABLES: dict[str, T.StructType] = {
    "lis_orders": LIS_ORDERS,
    "lis_blocks": LIS_BLOCKS,
    "engraver_feed": ENGRAVER_FEED,
    "bench_events": BENCH_EVENTS,
    "scan_log": SCAN_LOG,
    "tracked_blocks": TRACKED_BLOCKS,
    "tracked_slides": TRACKED_SLIDES,
    "tray_fillings": TRAY_FILLINGS,
    "action_log": ACTION_LOG,
    "lab_staff": LAB_STAFF,
    "lab_codes": LAB_CODES,
    "courier_locations": COURIER_LOCATIONS,
    "department_locations": DEPARTMENT_LOCATIONS,
}
