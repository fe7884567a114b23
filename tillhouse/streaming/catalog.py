"""Registry of streaming jobs, keyed by name."""

from tillhouse.streaming.events import (
    AbandonedCarts,
    HourlyFunnel,
    StagedEvents,
    UserVisits,
)
from tillhouse.streaming.orders import (
    CurrentOrders,
    DailyRevenue,
    OrderCompleteness,
    OrderStatusHistory,
)

EVENT_JOBS = (StagedEvents, HourlyFunnel, UserVisits, AbandonedCarts)
ORDER_JOBS = (CurrentOrders, DailyRevenue, OrderCompleteness, OrderStatusHistory)
STREAM_JOBS = {job.name: job for job in (*EVENT_JOBS, *ORDER_JOBS)}
