"""Defaults shared by the jobs: corpus layout, model input and PCA size."""

# Object-store root of the image corpus; below it sit the split folders.
DEFAULT_CORPUS_ROOT = "s3://img-corpus-7f3a/fruits"

# Split folder names of the corpus.
TRAINING = "Training"
TEST = "Test"
SPLITS = (TRAINING, TEST)

# File extensions (compared case-insensitively) that count as images.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")

# Network input: side in pixels and channel count.
IMAGE_SIZE = 224
CHANNELS = 3

# Per-channel means subtracted from blue, green and red bytes (ImageNet "caffe" preprocessing).
BGR_MEANS = (103.939, 116.779, 123.68)

# Width of the pooled ResNet-50 embedding.
FEATURE_DIM = 2048

# Default number of principal axes.
PCA_COMPONENTS = 50

# Rows shown by the index preview; number of classes in the report.
PREVIEW_ROWS = 10
TOP_CLASSES = 10
