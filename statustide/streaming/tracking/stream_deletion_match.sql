SELECT status.msg_partition, status.msg_offset,
       notice.msg_partition AS notice_partition, notice.msg_offset AS notice_offset, status_id AS id,
       (epoch_us(notice.msg_time) - epoch_us(status.msg_time)) // 1000 AS delay_ms, user_id = author_id AS by_author
FROM topic_statuses status JOIN deletion_notices notice USING (status_id)
WHERE epoch_us(notice.msg_time) - epoch_us(status.msg_time) BETWEEN -3600000000 AND 86400000000
