"""DataFrame -> DataFrame operators. Every window is partitioned by entity."""
