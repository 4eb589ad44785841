-- Rows dealt to each selected worker (view "loads": worker_index, worker_name, rows).
SELECT worker_name, rows FROM loads
