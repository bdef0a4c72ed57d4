"""Schemas and key columns for the standard tables."""

SERIAL = "head_serial_num"
IMAGE_URL = "peg_from_core_url_bb"
CAPTURE_TIME = "peg_sem_date"

INTACT = 0
DEFORMED = 1
CLASSES = (INTACT, DEFORMED)

LABELLED_SPLITS = ("train", "val")

RESULT_KEY = ("hd_num",)
MEASUREMENT_KEY = ("sbr_group", "drive_serial_num", "hd_lgc_psn")
SCORE_KEY = ("run_id", "epoch", "split", "row_pos")

SOURCE_IMAGES = (
    "head_serial_num string, peg_from_core_url_bb string, peg_sem_date timestamp_ntz, wafercode string, "
    "insert_date timestamp_ntz"
)
RESULTS = (
    "hd_num string, peg_sem_date timestamp_ntz, input_links string, wafercode string, wafer_substrate_lot_id string, "
    "last_update_date timestamp_ntz, probability_deformation double, probability_intact double, peg_class int"
)
URL_BODIES = "url string, server string, content binary"
IMAGE_FILES = "file_name string, content binary"
MANIFESTS = "line_id bigint, manifest string, head_serial_num string, label int"
MODEL_CHECKPOINTS = (
    "checkpoint_name string, epoch int, weights_intact array<double>, weights_deformed array<double>, "
    "bias_intact double, bias_deformed double"
)
LOGGED_SCORES = "run_id string, epoch int, split string, row_pos bigint, head_serial_num string, label int, logits array<float>"
TRAINING_HISTORY = "run_id string, epoch int, train_loss double, train_acc double, val_loss double, val_acc double"
MEASUREMENTS = (
    "sbr_group string, drive_serial_num string, hd_lgc_psn int, ida_date timestamp_ntz, "
    "last_update_date timestamp_ntz, reading double, note string"
)
MEASUREMENT_FEED = (
    "feed_id bigint, sbr_group string, drive_serial_num string, hd_lgc_psn int, inserted_date_time timestamp_ntz, "
    "last_update_date timestamp_ntz, reading double, note string"
)
DRIVE_TESTS = (
    "test_id bigint, sbr string, sn string, exp_prefix string, cms_config string, base_code string, "
    "comment_spec string, uncensor_cnt int, design string, started string, table_name string, queue string, "
    "repo_type string"
)
LOG_FILES = "path string, size_bytes bigint, is_dir boolean"
ERROR_LOG = "app string, msg string, insert_time timestamp_ntz, alert int"

SCHEMAS_BY_TABLE = {
    "source_images": SOURCE_IMAGES,
    "stored_results": RESULTS,
    "url_bodies": URL_BODIES,
    "image_files": IMAGE_FILES,
    "manifests": MANIFESTS,
    "model_checkpoints": MODEL_CHECKPOINTS,
    "logged_scores": LOGGED_SCORES,
    "training_history": TRAINING_HISTORY,
    "measurements": MEASUREMENTS,
    "measurement_feed": MEASUREMENT_FEED,
    "drive_tests": DRIVE_TESTS,
    "log_files": LOG_FILES,
}
