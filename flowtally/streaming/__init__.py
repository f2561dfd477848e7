"""Structured Streaming jobs. Each stores its checkpoint and tables in one folder and resumes from it on restart.

Monitoring records can arrive days late and must still be counted, so no watermark could safely evict state.
The jobs keep state in output tables partitioned by day instead, and each batch updates only the affected partitions.
"""
