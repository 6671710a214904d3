SELECT record_partition, record_offset, text AS payload,
    octet_length(record_value) AS payload_bytes
FROM payloads
