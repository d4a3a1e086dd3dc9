SELECT reading_id, ping_id, actions FROM @assessed_dataset
