-- Rows dealt per priority (view "dealt").
SELECT priority, count(*)::BIGINT AS rows FROM dealt GROUP BY priority
