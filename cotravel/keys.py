"""Key columns for each record type, shared across the library."""

SIGHTING_KEY = ["car_id", "road_id", "ts"]
PAIR_KEY = ["car_id1", "car_id2"]
SLOT_KEY = ["road_id", "slot"]
SESSION_KEY = ["road_id", "start_ts"]
CONVOY_KEY = ["repeat_num", "convoy_id"]
