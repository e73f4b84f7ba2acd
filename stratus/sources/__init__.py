"""Where data comes from and goes to: the topic, recorded snapshots, the lake, the served tables, live collection."""
