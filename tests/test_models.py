import os

import numpy as np
import pytest

from tests.support import by_hand, pictures
from tests.support.tables import assert_same_rows
from waferlens.operators import scoring
from waferlens.plans import classification
from waferlens.sources.checkpoints import load_exported_model
from waferlens.sources.tables import read_table


def expected_scores(data_dir, logits_fn):
    manifest_images = by_hand.load_manifest_images(data_dir, "test")
    return [
        (line.line_id, *logits_fn(pictures.to_model_input(pictures.decode(content))))
        for line, content in manifest_images
    ]


def test_model_is_loaded_once_per_worker(spark, sample_dir, tmp_path):
    class LazyModel:
        is_loaded = False

        def logits(self, batch):
            if not self.is_loaded:
                self.is_loaded = True
                with open(tmp_path / "loads", "a") as load_log:
                    print(os.getpid(), file=load_log)
            return np.zeros((len(batch), 2))

    scoring.score_pictures(
        read_table(spark, sample_dir, "image_files").repartition(96), LazyModel()
    ).collect()
    worker_pids = (tmp_path / "loads").read_text().split()
    assert 0 < len(worker_pids) == len(set(worker_pids)) < 90


def test_mirror_sensitivity(spark, data_dir):
    checkpoint = by_hand.checkpoint(data_dir)
    expected = []
    for line, content in by_hand.load_manifest_images(data_dir, "test"):
        variants = content, pictures.encode(
            pictures.decode(content)[:, ::-1], filters=(0,)
        )
        (_, prob, pred), (_, flipped_prob, flipped_pred) = (
            pictures.predict_from_logits(pictures.logits(variant, checkpoint))
            for variant in variants
        )
        expected.append(
            (
                line.line_id,
                line.head_serial_num,
                prob,
                flipped_prob,
                (prob + flipped_prob) / 2,
                pred != flipped_pred,
            )
        )
    assert_same_rows(classification.mirror_sensitivity(spark, data_dir), expected)


def build_channel_means_onnx_model():
    """Build an ONNX model, in protobuf wire format, whose logits are the input's red and blue channel means."""

    def encode_field(field_number, value):
        if isinstance(value, int):
            return bytes([field_number << 3, value])
        value = value.encode() if isinstance(value, str) else value
        return (
            bytes([field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7])
            + value
        )

    def encode_node(op_type, output, *inputs):
        return encode_field(
            1,
            b"".join(encode_field(1, name) for name in inputs)
            + encode_field(2, output)
            + encode_field(4, op_type),
        )

    float_tensor_type = encode_field(2, encode_field(1, encode_field(1, 1)))
    channel_selector = np.array([[1, 0], [0, 0], [0, 1]], np.float32).tobytes()
    graph = [
        encode_node("GlobalAveragePool", "pooled", "input"),
        encode_node("Flatten", "means", "pooled"),
        encode_node("MatMul", "logits", "means", "pick"),
        encode_field(2, "channel means"),
        encode_field(
            5,
            encode_field(1, 3)
            + encode_field(1, 2)
            + encode_field(2, 1)
            + encode_field(8, "pick")
            + encode_field(9, channel_selector),
        ),
        encode_field(11, encode_field(1, "input") + float_tensor_type),
        encode_field(12, encode_field(1, "logits") + float_tensor_type),
    ]
    return (
        encode_field(1, 8)
        + encode_field(7, b"".join(graph))
        + encode_field(8, encode_field(2, 13))
    )


def test_onnx_model_receives_normalized_images(spark, awkward_dir, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(build_channel_means_onnx_model())
    scores_df = classification.batch_inference(
        spark, awkward_dir, load_exported_model(str(tmp_path / "model.onnx"))
    )
    expected = sorted(
        expected_scores(awkward_dir, lambda image: (image[0].mean(), image[2].mean()))
    )
    logits = scores_df.select("line_id", "logit_intact", "logit_deformed").collect()
    np.testing.assert_allclose(sorted(logits), expected, atol=1e-4)
