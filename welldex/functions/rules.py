"""Rule tables of the archive and the event schema.

These values fix the results: folder names, keyword lists, bucket order and the
enumerations of the event schema.  They are the defaults of the operators'
keyword arguments, so another archive can pass its own lists.
"""

# Top folders whose rows are left out of binding (a process-historian export).
EXCLUDED_FOLDERS = ("PI System Manager Sleipner",)

# Top folders whose bound rows count as trusted evidence for a well.
TRUSTED_FOLDERS = ("Well_logs_pr_WELL", "Well_logs", "Well_technical_data")

# Minimum number of trusted rows for a well to enter the whitelist.
MIN_TRUSTED_ROWS = 30

# The two log trees whose layout fixes where the well folder sits.
LOGS_PER_WELL_FOLDER = "Well_logs_pr_WELL"
LOGS_FOLDER = "Well_logs"
TECHNICAL_FOLDER = "Well_technical_data"

# Path fragments and the score each adds to a path's preference (summed).
PATH_PREFERENCE = (
    ("/well_logs_pr_well/", 30),
    ("/well_logs/", 20),
    ("/well_technical_data/", 10),
)

# Lifecycle buckets in manifest display order; an unlisted bucket ranks 999.
BUCKET_DISPLAY_ORDER = (
    "Well_Construction_Reports",
    "DDR_HTML",
    "DDR_PDF",
    "DDR_XML",
    "Logs",
    "WellCat",
    "Casing",
    "Cementing",
    "WellControl_Pressure",
    "Completion_Tubing",
    "Stress_Geomech",
    "Survey_Trajectory",
    "WellTechnical_General",
    "Other",
)
UNLISTED_BUCKET_RANK = 999

# Keywords of the bucket rules, tested as plain substrings of the lower-cased blob.
CONSTRUCTION_KEYWORDS = (
    "drilling_program",
    "drilling program",
    "recommendation_to_drill",
    "recommendation to drill",
    "completion_report",
    "completion report",
    "completion log",
    "completionlog",
)
DDR_PDF_KEYWORDS = ("div. reports", "drilling report")
LOG_EXTENSIONS = ("las", "dlis", "lis")
LOG_TAGS = ("LAS", "DLIS", "LIS")
TECHNICAL_RULES = (
    ("Survey_Trajectory", ("survey", "trajectory", "directional", "gyro", "inclination", "azimuth", "dogleg")),
    ("Casing", ("casing", "csg", "liner", "shoe")),
    ("Cementing", ("cement", "cbl", "vdl", "bond log")),
    ("WellControl_Pressure", ("bop", "well control", "pressure test", "fit", "lot", "leak-off")),
    ("Completion_Tubing", ("tubing", "packer", "xmas tree", "christmas tree", "perforat")),
    ("Stress_Geomech", ("stress", "geomech", "fracture gradient", "pore pressure")),
)

# Name of the folder that holds the daily drilling reports in XML.
DDR_XML_FOLDER = "Daily Drilling Report - XML Version"

# Operation rules on the lower-cased report summary, first match wins.
# Each entry: (label, any-of keywords, optional second any-of list that must also match).
OPERATION_RULES = (
    ("retrieve_wear_bushing", ("wearbushing", "wear bushing"), None),
    ("wash_bop_wellhead", ("washed bop", "washed wellhead", "bop cavities"), None),
    ("run_casing", ("casing",), ("rih", "run")),
    ("cement", ("cement",), None),
    ("woc", ("woc",), None),
    ("test_bop", ("bop test",), None),
    ("choke_drill", ("choke drill",), None),
    ("ream", ("ream",), None),
    ("orient", ("orient",), None),
    ("drill", ("drill",), None),
    ("trip_out", ("pooh", "poh", "trip out"), None),
    ("trip_in", ("rih", "trip in"), None),
)
DEFAULT_OPERATION = "other"

# Verification rules: every label whose keywords match, in this order.
VERIFICATION_RULES = (
    ("well_static_flowcheck", ("flowcheck", "well static")),
    ("td_survey", ("to section td",)),
    ("gyro_confirmation", ("gyro",)),
    ("cement_displacement_confirmed", ("no backflow",)),
    ("casing_float_verified", ("float",)),
)

# Issue rules, first match wins.
ISSUE_RULES = (
    ("hydraulic_leak", ("hydraulic leak",)),
    ("mechanical_failure", ("hts failure", "unable to function hts")),
    ("tool_failure", ("tool",)),
)
DEFAULT_ISSUE = "none"

# Constants of a generated event document.
GENERATED_DOC_CONSTANTS = {
    "schema_version": "0.1",
    "hpht": True,
    "tight_well": True,
    "water_depth_m": 91,
    "rkb_msl_m": 54.9,
    "section_name": "Auto-generated from DDR XML",
    "context_notes": "Auto-generated from DDR XML (deterministic v0.1; date shifted -1 day).",
    "formation": "unknown",
    "source_page": 1,
}
DEFAULT_HOLE_SIZE_IN = 12.25

# Enumerations of the event schema.
OPERATION_TYPES = (
    "drill", "orient", "ream", "wash", "circulate", "condition_hole", "flow_check", "survey",
    "gyro_run", "trip_in", "trip_out", "woc", "cement", "test_bop", "choke_drill",
    "rig_up_casing", "run_casing", "land_hanger", "cement_casing", "pressure_test",
    "slip_and_cut", "retrieve_wear_bushing", "wash_bop_wellhead", "repair", "troubleshoot",
    "equipment_check", "other",
)
ISSUE_TYPES = (
    "none", "mechanical_failure", "hydraulic_leak", "losses", "influx", "stuck_pipe",
    "high_torque_drag", "hole_cleaning", "tool_failure", "weather", "unknown",
)
VERIFICATION_TYPES = (
    "none", "well_static_flowcheck", "toc_tagged", "bop_test", "pressure_test",
    "gyro_confirmation", "td_survey", "cement_displacement_confirmed", "casing_float_verified",
)
FORMATION_NAMES = ("Ty", "Ekofisk", "Tor", "Hod", "unknown")

# Verification labels that mark a section milestone.
MILESTONE_VERIFICATIONS = (
    "well_static_flowcheck", "toc_tagged", "bop_test", "gyro_confirmation", "td_survey",
    "casing_float_verified",
)
# Operations that count as drilling for depth progression and milestone checks.
PROGRESSION_OPERATIONS = ("drill", "orient", "ream")
TD_OPERATIONS = ("drill", "orient", "drill_to_td")
TRIP_OPERATIONS = ("trip_in", "trip_out")

# Required keys of an event document and of its parts.
DOCUMENT_KEYS = ("schema_version", "well", "section", "fluid_program", "events")
HEADER_KEYS = (
    ("well", ("name", "operator", "rig", "spud_date")),
    ("section", ("hole_size_in",)),
    ("fluid_program", ("mud_system", "mud_density_sg")),
)
EVENT_KEYS = ("date", "operation", "depth_start_md", "depth_end_md", "summary", "sources")
SCHEMA_VERSION = "0.1"
MISSING_DEPTH_SENTINEL = -999.99
MAX_SNIPPET_CHARS = 200
