"""Raw schemas, delivery readers, processed shapes and the lake layout and writers."""
